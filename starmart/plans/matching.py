"""Reports that credit plays to catalog songs and artists.

A play matches a catalog record when its ``song`` equals the record's ``title`` and its
``artist`` equals ``artist_name``, exactly.  Plays are first counted per distinct
(song, artist[, user]) with a partially aggregated ``groupBy``, and only those counts meet the
catalog: the join input shrinks from one row per play to one row per played text, and a very
popular song no longer sends all its plays into one join task.  Catalog keys are made distinct
on (title, artist_name, key), so a play counts once per song or artist however many records
repeat it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.text import normalize_text
from starmart.plans import star


def played_text_counts(play_rows: DataFrame, *extra: str) -> DataFrame:
    """Plays per distinct (song, artist, *extra); rows with null song or artist are kept."""
    return play_rows.groupBy("song", "artist", *extra).agg(F.count(F.lit(1)).alias("n"))


def catalog_keys(catalog: DataFrame, *keys: str) -> DataFrame:
    """Distinct (title, artist_name, *keys) of records that can match at all."""
    return (
        catalog.select("title", "artist_name", *keys)
        .where(F.col("title").isNotNull() & F.col("artist_name").isNotNull())
        .distinct()
    )


def _match(counts: DataFrame, keys: DataFrame) -> DataFrame:
    cond = (counts["song"] == keys["title"]) & (counts["artist"] == keys["artist_name"])
    return counts.join(keys, cond, "inner")


def _ranked_top(per_key: DataFrame, key: str, n: int, *extra: str) -> DataFrame:
    order = [F.col("plays").desc(), F.col(key).asc()]
    top = per_key.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), key, "plays", *extra
    )


def top_songs(play_rows: DataFrame, catalog: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` song_ids with most matched plays (ties by song_id), ranked from 1."""
    per_song = _match(played_text_counts(play_rows), catalog_keys(catalog, "song_id")).groupBy(
        "song_id"
    ).agg(F.sum("n").alias("plays"))
    return _ranked_top(per_song, "song_id", n)


def song_listeners(play_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Exact plays and distinct listeners per played song_id."""
    m = _match(played_text_counts(play_rows, "userId"), catalog_keys(catalog, "song_id"))
    return m.groupBy("song_id").agg(
        F.sum("n").alias("plays"), F.count_distinct("userId").alias("listeners")
    )


def approx_song_listeners(play_rows: DataFrame, catalog: DataFrame, lg_k: int = 14) -> DataFrame:
    """Plays and an HLL estimate of distinct listeners per played song_id.

    One mergeable HLL sketch is built per played (song, artist); sketches of texts that match
    the same song are unioned.  Small sets are counted exactly by the sketch.  Ids get a prefix,
    since sketches leave out empty texts and an empty id is a value.
    """
    counts = play_rows.groupBy("song", "artist").agg(
        F.count(F.lit(1)).alias("n"), F.hll_sketch_agg(F.concat(F.lit("u"), "userId"), lg_k).alias("sk")
    )
    m = _match(counts, catalog_keys(catalog, "song_id"))
    return m.groupBy("song_id").agg(
        F.sum("n").alias("plays"),
        F.hll_sketch_estimate(F.hll_union_agg("sk")).alias("listeners_approx"),
    )


def top_artists(play_rows: DataFrame, catalog: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` artist_ids with most matched plays (ties by artist_id), with listeners."""
    m = _match(played_text_counts(play_rows, "userId"), catalog_keys(catalog, "artist_id"))
    per_artist = m.groupBy("artist_id").agg(
        F.sum("n").alias("plays"), F.count_distinct("userId").alias("listeners")
    )
    return _ranked_top(per_artist, "artist_id", n, "listeners")


def plays_by_release_year(play_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plays per release year of the matched records (once per play and year), and songs."""
    m = _match(played_text_counts(play_rows), catalog_keys(catalog, "year", "song_id"))
    plays = m.select("song", "artist", "year", "n").distinct().groupBy("year").agg(F.sum("n").alias("plays"))
    songs = m.groupBy(F.col("year").alias("_year")).agg(F.count_distinct("song_id").alias("songs"))
    return plays.join(songs, F.col("year").eqNullSafe(F.col("_year"))).select("year", "plays", "songs")


def title_match_fanout(play_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per played title: plays, catalog rows with that title, title-and-artist rows summed
    over the plays, and the rows a title-only match produces."""
    pc = played_text_counts(play_rows)
    by_title = catalog.groupBy("title").agg(F.count(F.lit(1)).alias("title_rows"))
    by_pair = catalog.groupBy("title", "artist_name").agg(F.count(F.lit(1)).alias("pair_rows"))
    with_pair = pc.join(
        by_pair, (pc["song"] == by_pair["title"]) & (pc["artist"] == by_pair["artist_name"]), "left"
    )
    per_song = with_pair.groupBy("song").agg(
        F.sum("n").alias("plays"),
        F.sum(F.col("n") * F.coalesce(F.col("pair_rows"), F.lit(0))).alias("artist_rows"),
    )
    out = per_song.join(by_title, per_song["song"] == by_title["title"], "left")
    title_rows = F.coalesce(F.col("title_rows"), F.lit(0)).cast("bigint")
    return out.select(
        "song",
        F.col("plays").cast("bigint").alias("plays"),
        title_rows.alias("title_rows"),
        F.col("artist_rows").cast("bigint").alias("artist_rows"),
        (F.col("plays") * title_rows).cast("bigint").alias("fact_rows"),
    )


def unmatched_plays(play_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plays matching no catalog record by title and artist, per played (song, artist)."""
    counts = played_text_counts(play_rows, "userId")
    keys = catalog_keys(catalog)
    cond = (counts["song"] == keys["title"]) & (counts["artist"] == keys["artist_name"])
    lost = counts.join(keys, cond, "left_anti")
    return lost.groupBy("song", "artist").agg(
        F.sum("n").alias("plays"), F.count_distinct("userId").alias("users")
    )


def normalized_title_match(play_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per song_id, plays matched exactly and plays matched after normalizing both texts.

    Normalization (NFC, trim, full lower-casing) runs in a vectorized UDF over distinct texts
    only, never once per play.
    """
    counts = played_text_counts(play_rows)
    exact = _match(counts, catalog_keys(catalog, "song_id")).groupBy("song_id").agg(
        F.sum("n").alias("exact_plays")
    )
    norm_counts = counts.select(
        normalize_text("song").alias("nsong"), normalize_text("artist").alias("nartist"), "song", "artist", "n"
    )
    titles = catalog_keys(catalog, "song_id").select(
        normalize_text("title").alias("ntitle"), normalize_text("artist_name").alias("nname"), "song_id"
    ).distinct()
    nm = norm_counts.join(
        titles, (F.col("nsong") == F.col("ntitle")) & (F.col("nartist") == F.col("nname")), "inner"
    )
    normalized = nm.select("song", "artist", "song_id", "n").distinct().groupBy("song_id").agg(
        F.sum("n").alias("normalized_plays")
    )
    out = normalized.join(exact, "song_id", "left")
    return out.select(
        "song_id",
        F.coalesce(F.col("exact_plays"), F.lit(0)).cast("bigint").alias("exact_plays"),
        F.col("normalized_plays").cast("bigint"),
    )


def orphan_fact_keys(play_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fact rows whose start_time, userId, song_id or artist_id is null or missing from its
    dimension; the fact matches plays to the deduplicated songs table.

    The four keys are put in one column and counted per value, so the fact is built once and
    meets all dimensions in one join.
    """
    song_dim = star.songs(catalog)
    fact = star.songplays(play_rows, song_dim, star.MATCH_TITLE_ARTIST)
    dims = {
        "start_time": star.times(play_rows),
        "userId": star.users(play_rows),
        "song_id": song_dim,
        "artist_id": star.artists(catalog, dedupe="key"),
    }
    text = lambda key: (F.unix_seconds(key) if key == "start_time" else F.col(key)).cast("string")
    values = F.explode(F.array(*[F.struct(F.lit(k).alias("key_name"), text(k).alias("value")) for k in dims]))
    counts = fact.select(values.alias("v")).groupBy("v.key_name", "v.value").agg(F.count("*").alias("n"))
    known = reduce(DataFrame.unionByName, [d.select(F.lit(k).alias("key_name"), text(k).alias("value"), F.lit(True).alias("_known")) for k, d in dims.items()])
    # a row for each key, also when there are no facts
    none = play_rows.sparkSession.createDataFrame([(k, 0, 0) for k in dims], "key_name string, fact_rows long, missing_rows long")
    checked = counts.join(known, ["key_name", "value"], "left").select(
        "key_name", F.col("n").alias("fact_rows"), F.when(F.col("_known").isNull(), F.col("n")).otherwise(0).alias("missing_rows")
    )
    return none.unionByName(checked).groupBy("key_name").agg(F.sum("fact_rows").alias("fact_rows"), F.sum("missing_rows").alias("missing_rows"))


_PLAYS = "plays AS (SELECT * FROM listen_log WHERE page = 'NextSong')"
_KEYS = "(SELECT DISTINCT title, artist_name, {k} FROM song_catalog)"

TOP_SONGS_SQL = f"""
WITH {_PLAYS}, per AS (
  SELECT k.song_id, count(*) AS plays FROM plays p
  JOIN {_KEYS.format(k='song_id')} k ON p.song = k.title AND p.artist = k.artist_name
  GROUP BY k.song_id)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, song_id) AS INTEGER) AS rank, song_id, plays
FROM per ORDER BY plays DESC, song_id LIMIT 10
"""

SONG_LISTENERS_SQL = f"""
WITH {_PLAYS}
SELECT k.song_id, count(*) AS plays, count(DISTINCT p.userId) AS listeners FROM plays p
JOIN {_KEYS.format(k='song_id')} k ON p.song = k.title AND p.artist = k.artist_name
GROUP BY k.song_id
"""

TOP_ARTISTS_SQL = f"""
WITH {_PLAYS}, per AS (
  SELECT k.artist_id, count(*) AS plays, count(DISTINCT p.userId) AS listeners FROM plays p
  JOIN {_KEYS.format(k='artist_id')} k ON p.song = k.title AND p.artist = k.artist_name
  GROUP BY k.artist_id)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, artist_id) AS INTEGER) AS rank, artist_id,
  plays, listeners
FROM per ORDER BY plays DESC, artist_id LIMIT 10
"""

PLAYS_BY_RELEASE_YEAR_SQL = f"""
WITH {_PLAYS},
m AS (SELECT p.*, k.year, k.song_id FROM plays p
      JOIN {_KEYS.format(k='year, song_id')} k ON p.song = k.title AND p.artist = k.artist_name),
py AS (SELECT year, count(*) AS plays FROM plays p
       JOIN {_KEYS.format(k='year')} k ON p.song = k.title AND p.artist = k.artist_name
       GROUP BY year)
SELECT py.year, py.plays, s.songs FROM py
JOIN (SELECT year, count(DISTINCT song_id) AS songs FROM m GROUP BY year) s ON py.year IS NOT DISTINCT FROM s.year
"""

TITLE_MATCH_FANOUT_SQL = f"""
WITH {_PLAYS},
tr AS (SELECT title, count(*) AS title_rows FROM song_catalog GROUP BY title),
pr AS (SELECT title, artist_name, count(*) AS pair_rows FROM song_catalog GROUP BY 1, 2),
per AS (
  SELECT p.song, count(*) AS plays, sum(coalesce(pr.pair_rows, 0)) AS artist_rows FROM plays p
  LEFT JOIN pr ON p.song = pr.title AND p.artist = pr.artist_name
  GROUP BY p.song)
SELECT per.song, per.plays, CAST(coalesce(tr.title_rows, 0) AS BIGINT) AS title_rows,
  CAST(per.artist_rows AS BIGINT) AS artist_rows,
  CAST(per.plays * coalesce(tr.title_rows, 0) AS BIGINT) AS fact_rows
FROM per LEFT JOIN tr ON per.song = tr.title
"""

UNMATCHED_PLAYS_SQL = f"""
WITH {_PLAYS}
SELECT song, artist, count(*) AS plays, count(DISTINCT userId) AS users FROM plays p
WHERE NOT EXISTS (SELECT 1 FROM song_catalog c WHERE c.title = p.song AND c.artist_name = p.artist)
GROUP BY song, artist
"""

NORMALIZED_TITLE_MATCH_SQL = f"""
WITH {_PLAYS},
k AS (SELECT DISTINCT song_id, title, artist_name,
        lower(trim(nfc_normalize(title))) AS nt, lower(trim(nfc_normalize(artist_name))) AS na
      FROM song_catalog WHERE title IS NOT NULL AND artist_name IS NOT NULL),
pl AS (SELECT row_number() OVER () AS pid, song, artist,
        lower(trim(nfc_normalize(song))) AS ns, lower(trim(nfc_normalize(artist))) AS nar FROM plays),
nm AS (SELECT k.song_id, count(DISTINCT pl.pid) AS normalized_plays FROM pl
       JOIN k ON pl.ns = k.nt AND pl.nar = k.na GROUP BY k.song_id),
em AS (SELECT k.song_id, count(DISTINCT pl.pid) AS exact_plays FROM pl
       JOIN k ON pl.song = k.title AND pl.artist = k.artist_name GROUP BY k.song_id)
SELECT nm.song_id, CAST(coalesce(em.exact_plays, 0) AS BIGINT) AS exact_plays,
  CAST(nm.normalized_plays AS BIGINT) AS normalized_plays
FROM nm LEFT JOIN em USING (song_id)
"""

ORPHAN_FACT_KEYS_SQL = f"""
WITH {_PLAYS},
songs AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY
  title ASC NULLS LAST, artist_id ASC NULLS LAST, year ASC NULLS LAST, duration ASC NULLS LAST,
  artist_name ASC NULLS LAST) AS rn FROM song_catalog) WHERE rn = 1),
fact AS (SELECT make_timestamp((p.ts - p.ts % 1000) * 1000) AS start_time, p.userId, s.song_id,
  s.artist_id FROM plays p JOIN songs s ON p.song = s.title AND p.artist = s.artist_name),
tdim AS (SELECT DISTINCT make_timestamp((ts - ts % 1000) * 1000) AS start_time FROM plays
  WHERE ts IS NOT NULL),
udim AS (SELECT DISTINCT userId FROM plays),
adim AS (SELECT DISTINCT artist_id FROM song_catalog)
SELECT 'start_time' AS key_name, count(*) AS fact_rows,
  CAST(count(*) FILTER (WHERE start_time IS NULL OR start_time NOT IN (SELECT start_time FROM tdim)) AS BIGINT) AS missing_rows
FROM fact
UNION ALL
SELECT 'userId', count(*),
  CAST(count(*) FILTER (WHERE userId IS NULL OR userId NOT IN (SELECT userId FROM udim)) AS BIGINT)
FROM fact
UNION ALL
SELECT 'song_id', count(*),
  CAST(count(*) FILTER (WHERE song_id IS NULL OR song_id NOT IN (SELECT song_id FROM songs)) AS BIGINT)
FROM fact
UNION ALL
SELECT 'artist_id', count(*),
  CAST(count(*) FILTER (WHERE artist_id IS NULL OR artist_id NOT IN (SELECT artist_id FROM adim)) AS BIGINT)
FROM fact
"""
