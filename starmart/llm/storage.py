"""Tables kept between steps, in the folder that driver and executors share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starmart.session import checkpoint_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A path of its own for this run, under the cluster's ``spark.checkpoint.dir``."""
    return f"{checkpoint_root(spark)}/starmart-corpus/{name}-{uuid.uuid4().hex[:12]}"


#: Spark keeps shuffled rows until the driver happens to collect garbage, unless this is set.
REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """What is shuffled by the queries run in here leaves the executors' disks when each query ends."""
    before = spark.conf.get(REMOVE_SHUFFLES, "false")
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(REMOVE_SHUFFLES, before)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back.

    Later steps start from the files, so a lost executor costs only the tasks it was running,
    and nothing is computed twice.  Its shuffled rows are removed as soon as the files are written.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    with shuffles_removed(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_names(df: DataFrame, *names: str) -> list[str]:
    """Names for helper columns that no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    return [next(n for n in ("_" * i + name for i in range(len(taken) + 1)) if n.lower() not in taken) for name in names]
