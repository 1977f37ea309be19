"""Jobs for the analytical reports over the input tables under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.jobs.common import catalog, log
from starmart.plans import analysis, approx, audience, history, layout, listening, matching, moments, nearmatch, quality, reach
from starmart.plans.star import plays, songplays
from starmart.session import output_root
from starmart.sources.lake import write_table


def top_songs(spark: SparkSession, root: str) -> DataFrame:
    return matching.top_songs(plays(log(spark, root)), catalog(spark, root))


def top_artists(spark: SparkSession, root: str) -> DataFrame:
    return matching.top_artists(plays(log(spark, root)), catalog(spark, root))


def song_listeners(spark: SparkSession, root: str) -> DataFrame:
    return matching.song_listeners(plays(log(spark, root)), catalog(spark, root))


def approx_song_listeners(spark: SparkSession, root: str) -> DataFrame:
    return matching.approx_song_listeners(plays(log(spark, root)), catalog(spark, root))


def plays_by_release_year(spark: SparkSession, root: str) -> DataFrame:
    return matching.plays_by_release_year(plays(log(spark, root)), catalog(spark, root))


def title_match_fanout(spark: SparkSession, root: str) -> DataFrame:
    return matching.title_match_fanout(plays(log(spark, root)), catalog(spark, root))


def unmatched_plays(spark: SparkSession, root: str) -> DataFrame:
    return matching.unmatched_plays(plays(log(spark, root)), catalog(spark, root))


def normalized_title_match(spark: SparkSession, root: str) -> DataFrame:
    return matching.normalized_title_match(plays(log(spark, root)), catalog(spark, root))


def orphan_fact_keys(spark: SparkSession, root: str) -> DataFrame:
    return matching.orphan_fact_keys(plays(log(spark, root)), catalog(spark, root))


def count_plays(spark: SparkSession, root: str) -> DataFrame:
    return listening.count_plays(log(spark, root))


def sort_recent(spark: SparkSession, root: str) -> DataFrame:
    return listening.sort_recent(log(spark, root))


def preview_rows(spark: SparkSession, root: str) -> DataFrame:
    return listening.preview_rows(log(spark, root))


def plays_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return listening.plays_by_hour(log(spark, root))


def plays_by_weekday_level(spark: SparkSession, root: str) -> DataFrame:
    return listening.plays_by_weekday_level(log(spark, root))


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    return listening.daily_active_users(log(spark, root))


def paid_share_daily(spark: SparkSession, root: str) -> DataFrame:
    return listening.paid_share_daily(log(spark, root))


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    return listening.session_summary(log(spark, root))


def user_play_span(spark: SparkSession, root: str) -> DataFrame:
    return listening.user_play_span(log(spark, root))


def artist_rolling_plays(spark: SparkSession, root: str) -> DataFrame:
    return listening.artist_rolling_plays(log(spark, root))


def user_top_songs(spark: SparkSession, root: str) -> DataFrame:
    return listening.user_top_songs(log(spark, root))


def inactivity_sessions(spark: SparkSession, root: str) -> DataFrame:
    return listening.inactivity_sessions(log(spark, root))


def user_level_history(spark: SparkSession, root: str) -> DataFrame:
    return listening.user_level_history(log(spark, root))


def new_users_daily(spark: SparkSession, root: str) -> DataFrame:
    return listening.new_users_daily(log(spark, root))


def first_upgrade(spark: SparkSession, root: str) -> DataFrame:
    return listening.first_upgrade(log(spark, root))


def weekly_retention(spark: SparkSession, root: str) -> DataFrame:
    return listening.weekly_retention(log(spark, root))


def page_transitions(spark: SparkSession, root: str) -> DataFrame:
    return listening.page_transitions(log(spark, root))


def catalog_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.catalog_conflicts(catalog(spark, root))


def artist_location_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.artist_location_conflicts(catalog(spark, root))


def duplicate_events(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_events(log(spark, root))


def approx_daily_users(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_daily_users(log(spark, root))


def approx_session_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_session_quantiles(log(spark, root))


def heavy_hitter_songs(spark: SparkSession, root: str) -> DataFrame:
    return approx.heavy_hitter_songs(log(spark, root))


def level_stratified_sample(spark: SparkSession, root: str) -> DataFrame:
    return approx.level_stratified_sample(log(spark, root))


def artist_transition_rank(spark: SparkSession, root: str) -> DataFrame:
    return listening.artist_transition_rank(log(spark, root))


def artist_monthly_plays(spark: SparkSession, root: str) -> DataFrame:
    """Write the star tables of all plays, then count from them."""
    out = output_root(spark, "artist_monthly_plays")
    analysis.write_monthly_tables(log(spark, root), catalog(spark, root), out)
    return analysis.artist_monthly_plays(spark, out)


def regional_favourites(spark: SparkSession, root: str) -> DataFrame:
    return audience.regional_favourites(log(spark, root))


def artist_payout_shares(spark: SparkSession, root: str) -> DataFrame:
    return audience.artist_payout_shares(log(spark, root))


def weekly_song_chart(spark: SparkSession, root: str) -> DataFrame:
    return audience.weekly_song_chart(log(spark, root), catalog(spark, root))


def song_reactions(spark: SparkSession, root: str) -> DataFrame:
    return moments.song_reactions(log(spark, root))


def peak_concurrent_plays(spark: SparkSession, root: str) -> DataFrame:
    return moments.peak_concurrent_plays(log(spark, root))


def upgrade_paths(spark: SparkSession, root: str) -> DataFrame:
    return moments.upgrade_paths(log(spark, root))


def near_catalog_match(spark: SparkSession, root: str) -> DataFrame:
    return nearmatch.near_catalog_match(log(spark, root), catalog(spark, root))


def artist_reach(spark: SparkSession, root: str) -> DataFrame:
    """Write the daily summaries, then answer all 7-day and 28-day ranges from them."""
    path = f"{output_root(spark, 'artist_reach')}/daily_listeners.parquet"
    reach.write_daily_listeners(log(spark, root), path)
    return reach.artist_reach(spark, path)


def user_history_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Write the user history and the songplays linked to it; returns the songplays."""
    out = output_root(spark, "user_history_refresh")
    events = history.user_events(log(spark, root))
    write_table(events, f"{out}/user_events.parquet")
    events = spark.read.schema(events.schema).parquet(f"{out}/user_events.parquet")
    write_table(history.user_versions(events), f"{out}/user_history.parquet")
    versions = spark.read.parquet(f"{out}/user_history.parquet")
    write_table(history.songplays_with_versions(log(spark, root), events, versions, catalog(spark, root)), f"{out}/song_plays.parquet")
    return spark.read.parquet(f"{out}/song_plays.parquet")


def songplays_layout(spark: SparkSession, root: str) -> DataFrame:
    """Write the songplays as a grid of days and artists, and report how many files a lookup opens."""
    path = f"{output_root(spark, 'songplays_layout')}/song_plays.parquet"
    layout.write_clustered(songplays(plays(log(spark, root)), catalog(spark, root)), path)
    return layout.lookups(spark, path)
