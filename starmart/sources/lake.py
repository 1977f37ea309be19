"""Reading input tables and writing output tables as Parquet folders.

Inputs are read with their declared schema (no inference pass, and the scan still prunes
columns and pushes filters down).  Outputs always replace the whole table, so a rerun after a
failure midway leaves the same tables as one clean run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from starmart.schemas import INPUT_SCHEMAS
from starmart.sources.folders import disk_path, write_folders


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read input table ``name`` (``song_catalog``, ``listen_log``, ...) under ``root``."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(root, name))


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
    spread: str = "rebalance",
    listing: str | None = None,
) -> int | None:
    """Write ``df`` as Parquet, replacing the whole table; returns its rows if the write counts them.

    Such a write also lists the folders in the table ``listing``, if that is given.

    Partitioned tables are first shuffled on their partition columns, so each directory is
    written by few tasks and holds few files.  ``spread="rebalance"`` lets adaptive execution
    size those tasks by bytes and split a directory that holds a large share of the rows.
    ``spread="hash"`` uses the session's shuffle partition count instead; it suits layouts
    with very many small directories, which a byte-sized rebalance would pack into a few tasks
    that each create thousands of files.  On a disk, such layouts are written by
    :mod:`starmart.sources.folders`.  Static overwrite removes every old partition,
    including ones the new data no longer has.
    """
    partition_by = list(partition_by)
    if partition_by and spread == "hash" and mode == "overwrite":
        on_disk = disk_path(df.sparkSession, path)
        if on_disk:
            return write_folders(df, on_disk, partition_by, listing)
    if partition_by and spread == "hash":
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        df = df.repartition(n, *partition_by)
    elif partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode).option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return None


def read_table(
    spark: SparkSession, path: str, schema: T.StructType, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a written table back with its schema, columns in ``columns`` order.

    Partition columns come back from directory names; the declared schema keeps their types.
    """
    df = spark.read.schema(schema).parquet(path)
    return df.select(*(columns or schema.fieldNames()))


def row_count(spark: SparkSession, path: str) -> int:
    """Rows in a written Parquet table (answered from file footers)."""
    return spark.read.parquet(path).count()


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a table at ``path`` has been written by a job that finished.

    A write that failed midway can leave a folder with some files but without the ``_SUCCESS``
    marker that a committed Spark write leaves behind; such a folder counts as absent.
    """
    try:
        spark.read.text(f"{path.rstrip('/')}/_SUCCESS")
    except AnalysisException:
        return False
    return True
