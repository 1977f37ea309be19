"""Physical plans: no Python evaluation, no pair-producing joins, filters reach the scans."""

import contextlib
import io

import pytest

from starmart.jobs import reports
from tests.conftest import scale_dir


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_play_scans_read_only_the_columns_they_use(spark):
    plan = _plan(reports.top_songs(spark, scale_dir("sf0.01")))
    assert "ReadSchema: struct<page:string,song:string,artist:string>" in plan
    assert "ReadSchema: struct<song_id:string,title:string,artist_name:string>" in plan
