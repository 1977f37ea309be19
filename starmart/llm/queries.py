"""The corpus operators applied to a folder of tables, one function per result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import linededup, linkrank, mixing, pseudonyms, quality, sharding, shinglejoin, simhash, tokenfiles, warc
from starmart.llm.storage import new_folder, saved

SHARDS = 8
#: For these results only; a real key comes from a secret store.
PSEUDONYM_KEY = "example key"
URL_RULES = [
    ("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a balanced mix of all sources takes."""
    mixed = mixing.mix(table(spark, folder, "documents"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, compression ratios and the verdict for each document."""
    docs = table(spark, folder, "documents")
    return quality.measure(docs, ["doc_id"], quality.fit_limits(docs, table(spark, folder, "labels")))


def slot_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and place in it, with shards of nearly equal bytes."""
    docs = table(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        sharding.slot_of(F.col("doc_id"), F.col("text")).alias("virtual_slot"),
    )
    docs = saved(docs, "slots")
    slot_map = saved(sharding.balanced_map(sharding.slot_sizes(docs, "virtual_slot", "size"), SHARDS), "slot-map")
    placed = sharding.place_records(docs, "virtual_slot", slot_map, ["doc_id", "text_crc32"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token ids, read the files back, and return what they hold of each."""
    out = new_folder(spark, "tokens")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    manifest = tokenfiles.write_tokens(table(spark, folder, "documents"), out, vocabulary)
    return tokenfiles.read_digests(manifest, out)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, read these back, and return one row for each record."""
    out = new_folder(spark, "archives")
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    manifest = warc.write_archives(table(spark, folder, "pages"), out, ranges)
    return warc.read_archives(manifest, out)


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's url, by rule or by its host's place in the link graph."""
    return linkrank.judge_pages(table(spark, folder, "pages"), URL_RULES)


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced, and how many values were."""
    hidden = pseudonyms.pseudonymize(table(spark, folder, "documents"), PSEUDONYM_KEY, changed="n_replaced")
    return hidden.select("doc_id", "text", "n_replaced")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents joined by near-equal sets of four-word sequences, each with the smallest id of its group."""
    return shinglejoin.near_copies(table(spark, folder, "documents"), n=4, percent=85)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without lines that nearly repeat an earlier line, and the numbers of those lines."""
    return linededup.drop_repeated_lines(table(spark, folder, "documents"), removed="removed_lines").select("doc_id", "text", "removed_lines")


def close_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Documents joined by SimHash fingerprints that differ in three bits at most."""
    return simhash.near_copies(table(spark, folder, "documents"))
