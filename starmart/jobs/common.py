"""Shared steps of the jobs: session settings and input loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.session import use_utc
from starmart.sources.lake import read_input


def prepare(spark: SparkSession) -> None:
    use_utc(spark)


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    prepare(spark)
    return read_input(spark, root, name)


def log(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "listen_log")


def catalog(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "song_catalog")
