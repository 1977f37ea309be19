"""Pipelines that write tables: counts, layouts, reruns and merges."""

import os

import pytest
from starmart.sources.lake import is_complete


def _counts(df):
    return {r.table_name: r.row_count for r in df.collect()}


def test_a_folder_without_a_finished_write_counts_as_absent(spark, tmp_path):
    path = str(tmp_path / "t")
    assert not is_complete(spark, path)
    spark.range(3).write.parquet(path)
    assert is_complete(spark, path)
    half = tmp_path / "half"
    (half / "_temporary").mkdir(parents=True)
    assert not is_complete(spark, str(half))
