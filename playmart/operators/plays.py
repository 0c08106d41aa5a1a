"""Filters, aggregates and sort orders shared by the reports on the play table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions import named
from playmart.functions.text import lead_artist
from playmart.functions.times import EPOCH

LEADERBOARD_SIZE = 50

# Primary sort order of every leaderboard, before its own tie-breakers. Null durations sort first.
MOST_PLAYED_FIRST = "play_count DESC, total_duration_ms DESC NULLS FIRST"


def filter_dated_plays(plays: DataFrame) -> DataFrame:
    """Return plays with a non-null ``played_at``."""
    return plays.filter("played_at IS NOT NULL")


def filter_plays_with_track(plays: DataFrame) -> DataFrame:
    """Return plays of catalog tracks, excluding local files, which have no track ID."""
    return plays.filter("track_id IS NOT NULL")


def filter_plays_with_artist(plays: DataFrame) -> DataFrame:
    """Return plays that have an artist, adding the lead artist as ``artist_name``."""
    return plays.filter("artist_names != ''").withColumn("artist_name", lead_artist())


def play_measures(count_sql: str = "count(*)") -> list[Column]:
    """Return the aggregates used to rank and display a group of plays."""
    return named(
        play_count=count_sql,
        total_duration_ms="sum(duration_ms)",
        last_played_at="max(played_at)",
    )


def liking() -> Column:
    """Return the ``liking`` aggregate, a listener's affinity score based on play count.

    The score is log-scaled so that one track on repeat does not dominate a taste profile, and cast to
    an integer so that its sums do not depend on row order.
    """
    return F.expr("bigint(100 * ln(1 + count(*))) AS liking")


def latest_play(attributes: Sequence[str]) -> Column:
    """Return the ``latest`` aggregate, a struct with the ``attributes`` of each group's latest play.

    A null ``played_at`` counts as the latest. Ties are broken by each attribute ascending, nulls last.
    """
    tie_breakers = ", ".join(f"{name} IS NULL, {name}" for name in attributes)
    return F.expr(f"min(struct({EPOCH} - played_at, {tie_breakers})) AS latest")
