"""Every fact row is written once, and lookups by day or artist open few of the files."""

import pytest

from starmart.jobs import reports
from starmart.jobs.common import catalog, log
from starmart.plans.star import plays, songplays
from tests.conftest import scale_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_a_lookup_opens_a_small_part_of_the_files(spark, scale, tmp_path):
    found = reports.songplays_layout(spark, scale_dir(scale)).toPandas()
    fact = songplays(plays(log(spark, scale_dir(scale))), catalog(spark, scale_dir(scale)))
    written = spark.read.parquet(str(tmp_path / "out" / "songplays_layout" / "song_plays.parquet"))
    assert written.exceptAll(fact).isEmpty() and fact.exceptAll(written).isEmpty()
    assert found["files_total"].between(32, 128).all()
    for lookup, column in (("day", "date(start_time)"), ("artist", "artist_id")):
        rows = found[found["lookup"] == lookup]
        assert set(rows["value"]) == {str(r[0]) for r in fact.selectExpr(column).dropna().distinct().collect()}
        assert rows["fact_rows"].sum() == fact.selectExpr(column).dropna().count()
        assert (rows["files"] / rows["files_total"]).mean() <= 1 / 3
