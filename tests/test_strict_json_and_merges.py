"""JSON that must be rejected, merges that must survive a stop, and reports from written tables.

All log lines, users and songs here are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from starmart.jobs.common import catalog, log
from starmart.operators.graph import damped_walk_scores
from starmart.plans import analysis, listening, matching
from starmart.sources.rawjson import catalog_records, infer_schema, log_records, read_log_dir
from tests.compare import assert_same_rows
from tests.conftest import duck_rows, scale_dir

BAD = [
    "{not json}", '{"userId":"1"}{"userId":"2"}', "{'userId':'1'}", '{"userId":"1"} junk }', '{"a":1}] [{"b":2}', '{"a":1},{"b":2}',
    '{"ts":NaN}', '{"a":1', "[]", '[{"a":1}]', "", "null", '{"a":1}}', '{"a":{"b":1}', '{userId:"1"}', None,
]
GOOD = ["{}", ' {"userId":"1"}\t', '{"userId":"é","x":{"y":[1,{"z":"}"}]}}', '{"ts":12,"userId":null}', '{"userId":"\\u0041"}']


def lines_of(spark, texts):
    return spark.createDataFrame([("f.json", i, t) for i, t in enumerate(texts)], "file_name string, line_no long, line string")


def test_only_whole_json_objects_become_records(spark):
    records, rejects = log_records(lines_of(spark, BAD + GOOD))
    assert sorted(r.line_no for r in rejects.collect()) == list(range(len(BAD)))
    got = {r.line_no - len(BAD): (r.userId, r.ts) for r in records.collect()}
    assert got == {0: (None, None), 1: ("1", None), 2: ("é", None), 3: (None, 12), 4: ("A", None)}


def test_bad_files_and_bad_lines_do_not_reach_catalog_or_schema(spark):
    files = spark.createDataFrame([(f"d/{i}.json", t) for i, t in enumerate(BAD + GOOD)], "path string, body string").withColumn("modified_at", F.current_timestamp())
    records, rejects = catalog_records(files)
    assert (records.count(), rejects.count()) == (len(GOOD), len(BAD))
    assert [r.field for r in infer_schema(lines_of(spark, BAD + GOOD)).orderBy("position").collect()] == ["ts", "userId", "x"]


def test_a_large_log_file_is_read_in_splits_with_exact_line_numbers(spark, tmp_path):
    texts = [f'{{"n":{i}}}' + "é" * (i % 7) for i in range(5000)] + ["", "last"]
    (tmp_path / "a.json").write_text("\n".join(texts) + "\n", encoding="utf-8")
    (tmp_path / "b.json").write_bytes(b"one\r\ntwo")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        lines = read_log_dir(spark, str(tmp_path))
        got = {(os.path.basename(r.file_name), r.line_no): r.line for r in lines.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == {("a.json", i + 1): t for i, t in enumerate(texts)} | {("b.json", 1): "one", ("b.json", 2): "two"}


def users_frame(spark, rows):
    return spark.createDataFrame(rows, "userId string, ts long, level string, firstName string, lastName string, gender string")


def test_first_upgrade_needs_a_strictly_earlier_free_event(spark):
    events = [("a", 5, "free"), ("a", 5, "paid"), ("a", 4_000_000, "paid"), ("b", 1, "paid"), ("b", 2, "free"), ("c", 1, "free"), ("c", 2, "free"), ("c", 7, "paid"), ("c", 8, "free"), ("c", 9, "paid")]
    frame = spark.createDataFrame(events, "userId string, ts long, level string")
    got = sorted(map(tuple, listening.first_upgrade(frame).collect()))
    assert got == [("a", 5, 4_000_000), ("c", 2, 7)]


def test_an_empty_user_id_is_a_listener(spark):
    plays = spark.createDataFrame([("s", "a", "")], "song string, artist string, userId string")
    songs = spark.createDataFrame([("s", "a", "S1")], "title string, artist_name string, song_id string")
    assert matching.approx_song_listeners(plays, songs).first()["listeners_approx"] == 1


def test_a_walk_that_does_not_settle_is_an_error(spark):
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "a", 1.0), ("b", "c", 1.0)], "src string, dst string, w double")
    with pytest.raises(RuntimeError):
        damped_walk_scores(edges, max_iter=2)


@pytest.mark.parametrize("root", ["sf0.01", "odd"])
def test_monthly_plays_come_from_the_written_tables(spark, root, tmp_path):
    out = str(tmp_path / "star")
    analysis.write_monthly_tables(log(spark, scale_dir(root)), catalog(spark, scale_dir(root)), out)
    got = analysis.artist_monthly_plays(spark, out)
    want = duck_rows(scale_dir(root), analysis.ARTIST_MONTHLY_PLAYS_SQL)
    assert_same_rows(got.drop("artist_name"), want)
    december = analysis.artist_monthly_plays(spark, out, (2026, 12), (2026, 12))
    assert december.count() == ((want["year"] == 2026) & (want["month"] == 12)).sum()
    plan = december._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(" in plan or "PartitionFilters: [(" in plan
