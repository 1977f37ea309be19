import os
import time

from pyspark.sql import functions as F

from starmart.llm.storage import saved


def shuffle_files(spark) -> set[str]:
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    walks = (os.walk(folder.getPath()) for folder in folders)
    return {name for walk in walks for _, _, names in walk for name in names if name.startswith("shuffle_")}


def test_a_saved_table_leaves_no_shuffled_rows_behind(spark):
    before = shuffle_files(spark)
    table = saved(spark.range(10_000).repartition(5, "id").groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    for _ in range(50):  # files are removed in the background
        left = shuffle_files(spark) - before
        if not left:
            break
        time.sleep(0.1)
    assert not left
    assert sorted(r["count"] for r in table.collect()) == [1428] * 3 + [1429] * 4
