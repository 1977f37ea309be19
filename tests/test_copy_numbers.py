"""Copies of a row are numbered where they were counted; only rows with very many copies move again."""

import re

from starmart.operators.keys import number_copies


def test_only_rows_with_many_copies_are_spread(spark):
    copies = {"a": 1, "b": 3, "c": 4, "d": 7}
    rows = spark.createDataFrame([(name,) for name, n in copies.items() for _ in range(n)], "name string")
    numbered = number_copies(rows, ["name"], chunk=3)
    assert sorted(map(tuple, numbered.collect())) == [(name, i + 1) for name, n in copies.items() for i in range(n)]
    plan = numbered._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Filter \(_k#\d+L > 3\)", plan[plan.index("RebalancePartitions"):])
