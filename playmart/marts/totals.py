"""Recent plays, and listening totals per day and per rolling window."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions import named
from playmart.functions.text import lead_artist
from playmart.functions.times import MILLISECONDS_PER_UNIT, total_duration_columns
from playmart.operators.periods import RollingScope
from playmart.operators.ranking import top_k
from playmart.schemas import PLAY_COLUMNS, PLAY_KEY

RECENT_PLAYS_LIMIT = 50

# Null timestamps sort as the newest. The other columns are tie-breakers for a deterministic order.
NEWEST_FIRST = ", ".join(
    ["played_at DESC NULLS FIRST"]
    + [f"{column} NULLS LAST" for column in PLAY_COLUMNS if column not in PLAY_KEY]
)


def recent_plays(plays: DataFrame, n: int = RECENT_PLAYS_LIMIT) -> DataFrame:
    """Return each listener's ``n`` most recent plays, with the play date and duration in minutes."""
    return top_k(plays, ["listener_id"], NEWEST_FIRST, n).selectExpr(
        "listener_id",
        "played_at",
        "cast(to_date(played_at) AS TIMESTAMP_NTZ) AS played_at_date",
        "track_id",
        "track_name",
        "artist_names",
        "album_name",
        "album_cover_url",
        "duration_ms",
        f"duration_ms / {MILLISECONDS_PER_UNIT['minutes']}D AS duration_minutes",
        "explicit",
        "context_uri",
        "ingested_at",
    )


def daily_totals(plays: DataFrame) -> DataFrame:
    """Aggregate plays, distinct tracks and duration per listener and UTC day; null timestamps get a null date."""
    return plays.groupBy("listener_id", *named(play_date="to_date(played_at)")).agg(
        *named(play_count="count(*)", distinct_track_count="count(DISTINCT track_id)"),
        *total_duration_columns(milliseconds="sum(duration_ms)"),
        *named(total_duration_ms="sum(duration_ms)"),
    )


def compute_window_totals(
    plays: DataFrame, scope: RollingScope = RollingScope()
) -> DataFrame:
    """Aggregate plays, distinct tracks and lead artists, duration and time range per listener and rolling window.

    The windows are nested, so a track or artist belongs to every window that contains its latest play.
    A single aggregation finds that play and sums the plays by their narrowest window. Only these
    partial aggregates, which are additive, are replicated to the wider windows.
    """
    plays_with_age = scope.with_age(plays).withColumns(
        {"artist": lead_artist(), "tier": scope.narrowest()}
    )
    # Grouping sets would give the same rows, but would block predicate pushdown for listener filters.
    facets = {
        name: f"if(facet = {i}, {name}, NULL)"
        for i, name in enumerate(["tier", "track_id", "artist"])
    }
    exploded = plays_with_age.withColumn(
        "facet", F.expr(f"explode(sequence(0, {len(facets) - 1}))")
    )
    partial_totals = exploded.groupBy("listener_id", *named(**facets)).agg(
        *named(
            age="min(age)",
            plays="count(*)",
            ms="sum(duration_ms)",
            first_at="min(played_at)",
            last_at="max(played_at)",
        )
    )
    return (
        scope.assign(partial_totals)
        .groupBy("listener_id", "window_key")
        .agg(
            scope.label(),
            *named(
                play_count="sum(if(tier IS NULL, 0, plays))",
                distinct_track_count="count(track_id)",
                distinct_artist_count="count(artist)",
            ),
            *total_duration_columns(milliseconds="sum(if(tier IS NULL, NULL, ms))"),
            F.expr("min(if(tier IS NULL, NULL, first_at)) AS first_played_at"),
            F.expr("max(last_at) AS last_played_at"),
        )
    )
