"""Service-wide trends aggregated across all listeners."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions import named
from playmart.functions.times import month_start, total_duration_columns
from playmart.operators.periods import CalendarScope
from playmart.operators.plays import (
    LEADERBOARD_SIZE,
    MOST_PLAYED_FIRST,
    filter_dated_plays,
    latest_play,
    filter_plays_with_artist,
    filter_plays_with_track,
)
from playmart.operators.ranking import top_k
from playmart.session import materialize


def overall_top_tracks(plays: DataFrame, k: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the most played tracks per month and year, with their latest name and distinct listener count.

    Tracks are ranked on simple totals first. Names and distinct listener counts need a much larger
    shuffle, so they are computed only for the top tracks.
    """
    scope = CalendarScope()
    join_keys = [*scope.keys, "track_id"]
    valid_plays = filter_plays_with_track(filter_dated_plays(plays))
    chart = materialize(
        top_k(
            get_top_track_candidates(valid_plays, k),
            scope.keys,
            f"{MOST_PLAYED_FIRST}, track_id",
            k,
        ),
        "chart",
    )
    # Safe to broadcast: the chart has at most k rows per calendar period, regardless of play volume.
    top_track_plays = valid_plays.join(
        F.broadcast(chart.select("track_id")), "track_id", "left_semi"
    )
    ranked_plays = scope.assign(top_track_plays).join(F.broadcast(chart), join_keys)
    rank_keys = [*scope.keys, "rank"]
    # Per-listener rows aggregate into one row with a null name, so the tie on played_at resolves to the latest name.
    return (
        ranked_plays.groupingSets(
            [[*rank_keys, "listener_id"], [*rank_keys, "track_name"]],
            *rank_keys,
            "listener_id",
            "track_name",
        )
        .agg(*named(played_at="max(played_at)"))
        .groupBy(*rank_keys, "track_name")
        .agg(*named(played_at="max(played_at)", listeners="count(listener_id)"))
        .groupBy(*rank_keys)
        .agg(latest_play(["track_name"]), *named(listener_count="sum(listeners)"))
        .join(F.broadcast(chart), rank_keys)
        .select(
            *scope.keys,
            "rank",
            "track_id",
            "latest.track_name",
            "play_count",
            "listener_count",
            *total_duration_columns("minutes"),
        )
    )


def get_top_track_candidates(plays: DataFrame, k: int) -> DataFrame:
    """Return per-period totals for tracks with at least as many dated ``plays`` as the period's ``k``-th track.

    Yearly and monthly totals use conditional aggregation, so no play is duplicated. A histogram of play
    counts then gives the top-k threshold without sorting the long tail.
    """
    # Part 0 is the full year; parts 1-12 are its months.
    period_filters = ["true", *(f"month = {month}" for month in range(1, 13))]
    agg_exprs = {}
    for period, condition in enumerate(period_filters):
        agg_exprs[f"plays_{period}"] = f"count_if({condition})"
        agg_exprs[f"ms_{period}"] = f"sum(if({condition}, duration_ms, NULL))"
    dated_plays = plays.selectExpr(
        "track_id", "duration_ms", "to_date(played_at) AS day"
    )
    by_year = (
        dated_plays.withColumn("month", F.month("day"))
        .groupBy("track_id", *named(year="year(day)"))
        .agg(*named(**agg_exprs))
    )
    stack_args = ", ".join(
        f"{period}, plays_{period}, ms_{period}"
        for period in range(len(period_filters))
    )
    totals = (
        materialize(by_year, "track-years")
        .selectExpr(
            "track_id",
            "year",
            f"stack({len(period_filters)}, {stack_args}) AS (part, play_count, total_duration_ms)",
        )
        .filter("play_count > 0")
    )
    higher_ranked_count = (
        "sum(tracks) OVER (PARTITION BY year, part ORDER BY play_count DESC) - tracks"
    )
    thresholds = (
        totals.groupBy("year", "part", "play_count")
        .agg(*named(tracks="count(*)"))
        .withColumn("ahead", F.expr(higher_ranked_count))
        .filter(F.col("ahead") < k)
        .groupBy("year", "part")
        .agg(*named(fewest_plays="min(play_count)"))
    )
    return (
        totals.join(F.broadcast(thresholds), ["year", "part"])
        .filter("play_count >= fewest_plays")
        .selectExpr(
            "if(part = 0, 'year', 'month') AS period_type",
            "cast(make_date(year, greatest(part, 1), 1) AS TIMESTAMP_NTZ) AS period_start",
            "track_id",
            "play_count",
            "total_duration_ms",
        )
    )


def genre_shares(plays: DataFrame, artists: DataFrame) -> DataFrame:
    """Compute each genre's monthly share, splitting each play evenly across the genres of its artist name."""
    genres = (
        artists.selectExpr(
            "trim(artist_name) AS artist_name", "explode(genres) AS genre"
        )
        .filter("genre != ''")
        .distinct()
        .selectExpr("*", "count(*) OVER (PARTITION BY artist_name) AS genre_count")
    )
    monthly_counts = (
        filter_plays_with_artist(filter_dated_plays(plays))
        .groupBy(month_start(), "artist_name")
        .count()
    )
    return (
        monthly_counts.join(genres, "artist_name")
        .groupBy("month_start", "genre")
        .agg(*named(weighted_plays="sum(count / genre_count)"))
        .selectExpr(
            "*",
            "weighted_plays / sum(weighted_plays) OVER (PARTITION BY month_start) AS genre_share",
        )
    )


def play_contexts(plays: DataFrame) -> DataFrame:
    """Aggregate plays by month and context type, the second segment of a URI like ``music:playlist:ID``."""
    context_type = "coalesce(nullif(split_part(context_uri, ':', 2), ''), 'none')"
    return (
        filter_dated_plays(plays)
        .groupBy(month_start(), *named(context_type=context_type))
        .agg(
            *named(
                play_count="count(*)",
                listener_count="count(DISTINCT listener_id)",
                context_count="count(DISTINCT context_uri)",
            ),
            *total_duration_columns("minutes", milliseconds="sum(duration_ms)"),
            *named(explicit_share="avg(int(explicit))"),
        )
    )


def cohort_retention(plays: DataFrame) -> DataFrame:
    """Compute the share of each monthly cohort of new listeners that is active in each later month."""
    active_months = (
        filter_dated_plays(plays)
        .select("listener_id", month_start())
        .distinct()
        .selectExpr(
            "month_start",
            "min(month_start) OVER (PARTITION BY listener_id) AS cohort_month",
        )
    )
    # Every member is active in the cohort's first month, so the maximum active count is the cohort size.
    return (
        active_months.withColumn(
            "months_since", F.months_between("month_start", "cohort_month").cast("int")
        )
        .groupBy("cohort_month", "months_since")
        .agg(
            *named(
                cohort_size="max(count(*)) OVER (PARTITION BY cohort_month)",
                active_listeners="count(*)",
            )
        )
        .selectExpr("*", "active_listeners / cohort_size AS retention")
    )
