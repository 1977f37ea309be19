"""Catalog songs that unmatched plays probably mean, with small typing errors in title or artist."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.edits import piece_keys, search_keys
from starmart.plans.matching import catalog_keys, played_text_counts
from starmart.plans.star import plays as only_plays

EDITS = 2


def _keys(title: Column, artist: Column, keys_of) -> Column:
    """Keys for every way to divide the edits: all in the title, all in the artist, or some in each."""
    ways = [F.transform(keys_of(title, EDITS), lambda k: F.xxhash64(F.lit(0), artist, k))]
    ways.append(F.transform(keys_of(artist, EDITS), lambda k: F.xxhash64(F.lit(EDITS), title, k)))
    for edits in range(1, EDITS):
        pairs = F.transform(keys_of(title, edits), lambda t: F.transform(keys_of(artist, EDITS - edits), lambda a: F.xxhash64(F.lit(edits), t, a)))
        ways.append(F.flatten(pairs))
    return F.explode(F.array_distinct(F.concat(*ways))).alias("_key")


def near_catalog_match(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Played texts that equal no catalog text, with every catalog text at most two edits away.

    ``distance`` adds the edits of title and artist.  Equal artists with near titles, equal titles with
    near artists, and one edit in each are searched under keys of their own, so popular artists and
    common titles do not meet as a whole.
    """
    texts = catalog_keys(catalog)
    counts = played_text_counts(only_plays(log)).where("song is not null and artist is not null").withColumnRenamed("n", "plays")
    unmatched = counts.join(texts, (F.col("song") == F.col("title")) & (F.col("artist") == F.col("artist_name")), "left_anti")
    searched = unmatched.select("song", "artist", "plays", _keys(F.col("song"), F.col("artist"), search_keys))
    indexed = texts.select("title", "artist_name", _keys(F.col("title"), F.col("artist_name"), piece_keys))
    away = lambda a, b: F.levenshtein(a, b, EDITS)  # -1 beyond the limit
    found = searched.join(indexed, "_key").withColumns({"_t": away("song", "title"), "_a": away("artist", "artist_name")})
    near = found.where((F.col("_t") >= 0) & (F.col("_a") >= 0) & (F.col("_t") + F.col("_a") <= EDITS))
    return near.select("song", "artist", "title", "artist_name", (F.col("_t") + F.col("_a")).cast("int").alias("distance"), "plays").distinct()
