"""Approximate listening time quantiles and heavy-hitter tracks."""

from math import ceil

from pyspark.sql import DataFrame

from playmart.functions import named
from playmart.functions.times import month_start
from playmart.operators.plays import filter_dated_plays, filter_plays_with_track

QUANTILE_PERCENTS = (50, 90, 99)

# The rank error of an approximate quantile is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

HEAVY_HITTER_SHARE = 0.002


def estimate_daily_minutes_quantiles(daily: DataFrame) -> DataFrame:
    """Estimate monthly quantiles of daily minutes per listener, counting only days with plays."""
    probabilities = ", ".join(str(percent / 100) for percent in QUANTILE_PERCENTS)
    quantiles_sql = (
        f"percentile_approx(total_minutes, array({probabilities}), {QUANTILE_ACCURACY})"
    )
    return (
        daily.filter("play_date IS NOT NULL AND total_minutes IS NOT NULL")
        .groupBy(month_start("play_date"))
        .agg(
            *named(
                listener_days="count(*)",
                **{
                    f"p{p}_minutes": f"{quantiles_sql}[{i}]"
                    for i, p in enumerate(QUANTILE_PERCENTS)
                },
                max_minutes="max(total_minutes)",
            )
        )
    )


def find_heavy_hitter_tracks(
    plays: DataFrame, share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return every track with at least ``share`` of a year's plays, and none with less than ``share / 2``.

    Each task emits one frequent-items sketch per year. With ``m`` counters, the estimation error is at
    most ``3.5 / m`` of the plays. ``m`` is chosen to bound the error at ``0.25 * share`` and the
    threshold is ``0.75 * share``, so both guarantees hold deterministically.
    """
    threshold = 0.75 * share
    num_counters = ceil(3.5 / (0.25 * share))
    return (
        filter_plays_with_track(filter_dated_plays(plays))
        .groupBy(*named(play_year="year(played_at)"))
        .agg(
            *named(
                year_plays="count(*)",
                top=f"approx_top_k(track_id, {ceil(2 / share)}, {num_counters})",
            )
        )
        .selectExpr(
            "play_year", "inline(top) AS (track_id, play_estimate)", "year_plays"
        )
        .filter(f"play_estimate >= {threshold}D * year_plays")
    )
