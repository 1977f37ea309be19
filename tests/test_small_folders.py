"""Tables with a small file in each of many folders.  The values are made up for the tests."""

import os

import pytest
from starmart.sources.lake import is_complete, write_table

ROWS = [
    ("s1", 1999, "AR1"), ("s2", 1999, "AR1"), ("s3", 1999, None), ("s4", 1999, ""), ("s5", None, "AR1"),
    ("s6", 0, "a/b=c:d%e?#*'\"\\{[]^}"), ("s7", 0, "Zoë 日本 \x01\t\x7f~&+."), ("s8", 0, " "),
]


def folders(root):
    return {os.path.relpath(d, root): names for d, below, names in os.walk(root) if not below}


@pytest.fixture
def songs(spark):
    return spark.createDataFrame(ROWS, "song_id string, year long, artist_id string")


def test_each_folder_gets_one_file_and_the_name_that_spark_gives_it(spark, songs, tmp_path):
    ours, plain = str(tmp_path / "ours"), str(tmp_path / "plain")
    assert write_table(songs, ours, ["year", "artist_id"], spread="hash") == len(ROWS)
    songs.write.partitionBy("year", "artist_id").parquet(plain)
    assert folders(ours).keys() == folders(plain).keys()
    assert all(len(names) == 1 for names in folders(ours).values())
    read = [sorted(map(tuple, spark.read.schema(songs.schema).parquet(p).collect()), key=str) for p in (ours, plain)]
    assert read[0] == read[1] and len(read[0]) == len(ROWS)


def test_a_write_replaces_the_whole_table_or_leaves_it(spark, songs, tmp_path):
    path = str(tmp_path / "songs")
    write_table(songs, path, ["year", "artist_id"], spread="hash")
    before = folders(path)
    with pytest.raises(Exception, match="made up"):
        write_table(songs.selectExpr("raise_error('made up') AS song_id", "year", "artist_id"), path, ["year", "artist_id"], spread="hash")
    assert folders(path) == before
    write_table(songs.where("year = 0"), path, ["year", "artist_id"], spread="hash")
    assert {name.split("/")[0] for name in folders(path)} == {"year=0"}
    assert is_complete(spark, path) and os.listdir(tmp_path) == ["songs"]
    assert write_table(songs.where("false"), path, ["year", "artist_id"], spread="hash") == 0
    assert os.listdir(path) == ["_SUCCESS"]
