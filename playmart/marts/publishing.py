"""Build the nine marts and publish them as SQL views or tables."""

import uuid
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from playmart.functions import named
from playmart.functions.times import month_start
from playmart.marts.leaderboards import (
    artist_totals,
    bucketed_top_artists,
    bucketed_top_genres,
    bucketed_top_tracks,
    enrich_with_artists,
    heard_artists,
    rank_artists,
    rank_genres,
    top_tracks,
)
from playmart.marts.totals import daily_totals, recent_plays, compute_window_totals
from playmart.operators.buckets import (
    joining_within_buckets,
    split_off_large_groups,
    write_buckets,
)
from playmart.operators.periods import (
    BucketedRollingScope,
    CalendarScope,
    RollingScope,
    anchored_scopes,
)
from playmart.operators.sizing import estimate_size_bytes
from playmart.schemas import PLAY_COLUMNS
from playmart.session import bounded_tasks, materialize, run_concurrently
from playmart.sources.paths import qualify_path
from playmart.sources.warehouse import Warehouse

DATABASE = "analytics"
MARTS = (
    "recent_tracks",
    "daily_listening_totals",
    "listening_totals_windows",
    *(
        f"top_{entity}_{scope}"
        for entity in ("tracks", "artists", "genres")
        for scope in ("calendar", "rolling")
    ),
)

# A listener with more plays than this is spread over many tasks instead of being kept in one bucket.
HEAVY_LISTENER_THRESHOLD = 100_000

# For a plays table below this size, bucketing costs more than the shuffles it avoids.
_WORTH_BUCKETING_BYTES = 16 * 2**20


def build_marts(
    plays: DataFrame, artists: DataFrame, share_work: bool = False
) -> dict[str, DataFrame]:
    """Return the marts, keyed by published name.

    The marts are lazy by default. Set ``share_work`` when all of them will be read, to materialize their
    shared intermediates: window anchors, monthly play aggregates and artist totals. For a large plays
    table, it writes bucketed tables with :func:`build_bucketed_marts` instead.
    """
    if share_work and estimate_size_bytes(plays) > _WORTH_BUCKETING_BYTES:
        return build_bucketed_marts(plays, artists)
    return _build_shuffled_marts(plays, artists, share_work)


def build_bucketed_marts(
    plays: DataFrame,
    artists: DataFrame,
    heavy_threshold: int = HEAVY_LISTENER_THRESHOLD,
) -> dict[str, DataFrame]:
    """Build the marts from plays bucketed by listener, so aggregation and ranking need no shuffle.

    Listeners with more than ``heavy_threshold`` plays would skew a bucket, so they use the shuffle-based path.
    """
    regular_plays, heavy_plays, buckets = split_off_large_groups(
        plays, "listener_id", heavy_threshold
    )
    with bounded_tasks(plays.sparkSession):
        regular_marts, heavy_marts = run_concurrently(
            plays.sparkSession,
            lambda: _build_marts_in_buckets(regular_plays, artists, buckets),
            lambda: _build_heavy_listener_marts(heavy_plays, artists),
        )
    return {
        name: mart.unionByName(heavy_marts[name])
        for name, mart in regular_marts.items()
    }


def _build_heavy_listener_marts(
    plays: DataFrame, artists: DataFrame
) -> dict[str, DataFrame]:
    marts = _build_shuffled_marts(
        materialize(plays, "busy-plays"), artists, share_work=True
    )
    # This mart sorts full rows for a top-k, so materialize it here instead of relying on the reader's task size.
    return {
        **marts,
        "recent_tracks": materialize(marts["recent_tracks"], "recent-plays"),
    }


def _build_marts_in_buckets(
    plays: DataFrame, artists: DataFrame, buckets: int
) -> dict[str, DataFrame]:
    plays = write_buckets(
        plays.select(*PLAY_COLUMNS), "listener_id", buckets, "listener-plays"
    )
    listener_artists = write_buckets(
        heard_artists(plays, artists), "listener_id", buckets, "heard-artists"
    )
    with joining_within_buckets(plays.sparkSession):
        enriched = write_buckets(
            enrich_with_artists(plays, listener_artists),
            "listener_id",
            buckets,
            "listener-artists",
        )
    calendar = CalendarScope()
    rolling = BucketedRollingScope()
    return {
        "recent_tracks": recent_plays(plays),
        "daily_listening_totals": daily_totals(plays),
        "listening_totals_windows": compute_window_totals(plays, rolling),
        "top_tracks_calendar": bucketed_top_tracks(plays, calendar),
        "top_tracks_rolling": bucketed_top_tracks(plays, rolling),
        "top_artists_calendar": bucketed_top_artists(enriched, calendar),
        "top_artists_rolling": bucketed_top_artists(enriched, rolling),
        "top_genres_calendar": bucketed_top_genres(enriched, calendar),
        "top_genres_rolling": bucketed_top_genres(enriched, rolling),
    }


def _build_shuffled_marts(
    plays: DataFrame, artists: DataFrame, share_work: bool
) -> dict[str, DataFrame]:
    if share_work:
        spark = plays.sparkSession
        materialize_monthly = partial(
            materialize, _aggregate_plays_by_month(plays), "monthly-plays"
        )
        (play_scope, track_scope, artist_scope), monthly = run_concurrently(
            spark, partial(anchored_scopes, plays), materialize_monthly
        )
        calendar = CalendarScope(count="sum(plays)")
        totals = artist_totals(monthly, calendar), artist_totals(plays, artist_scope)
        period_totals, window_totals = run_concurrently(
            spark, *(partial(materialize, df, "artist-totals") for df in totals)
        )
    else:
        play_scope = track_scope = artist_scope = RollingScope()
        monthly, calendar = plays, CalendarScope()
        period_totals = artist_totals(plays, calendar)
        window_totals = artist_totals(plays, artist_scope)
    return {
        "recent_tracks": recent_plays(plays),
        "daily_listening_totals": daily_totals(plays),
        "listening_totals_windows": compute_window_totals(plays, play_scope),
        "top_tracks_calendar": top_tracks(monthly, calendar),
        "top_tracks_rolling": top_tracks(plays, track_scope),
        "top_artists_calendar": rank_artists(period_totals, artists, calendar),
        "top_artists_rolling": rank_artists(window_totals, artists, artist_scope),
        "top_genres_calendar": rank_genres(period_totals, artists, calendar),
        "top_genres_rolling": rank_genres(window_totals, artists, artist_scope),
    }


def _aggregate_plays_by_month(plays: DataFrame) -> DataFrame:
    """Aggregate play count, duration and latest play time by listener, track attributes and month."""
    group_columns = [
        "listener_id",
        "track_id",
        "track_name",
        "artist_names",
        "album_cover_url",
    ]
    measures = named(
        plays="count(*)", duration_ms="sum(duration_ms)", played_at="max(played_at)"
    )
    return (
        plays.groupBy(*group_columns, month_start()).agg(*measures).drop("month_start")
    )


def publish_views(marts: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Register each mart as a temporary view, recomputed on every read, and return the views by name."""
    for name, mart in marts.items():
        mart.createOrReplaceTempView(name)
    return {name: mart.sparkSession.table(name) for name, mart in marts.items()}


def publish_tables(
    marts: Mapping[str, DataFrame], location: str, database: str = DATABASE
) -> dict[str, DataFrame]:
    """Write each mart under ``location``, register it as ``<database>.<name>`` and return the tables by name.

    Every run writes to new directories, and table locations are updated only after all marts are
    complete. Readers never see a partially written mart, and earlier versions stay on disk.
    """
    spark = next(iter(marts.values())).sparkSession
    # Qualify the path: unlike the writer, the catalog resolves relative paths against its own directory.
    location, version = qualify_path(spark, location), uuid.uuid4().hex
    paths = {name: f"{location}/{name}/{version}" for name in marts}

    def write_mart(name: str) -> None:
        # Sorting lets a filter on one listener skip all but one or two Parquet pages per file.
        marts[name].sortWithinPartitions("listener_id").write.parquet(paths[name])

    run_concurrently(spark, *(partial(write_mart, name) for name in marts))

    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION :folder",
        {"folder": location},
    )
    tables = {name: f"`{database}`.`{name}`" for name in marts}
    for name, table in tables.items():
        if spark.catalog.tableExists(table):
            spark.sql(
                f"ALTER TABLE {table} SET LOCATION :folder", {"folder": paths[name]}
            )
        else:
            spark.catalog.createTable(table, paths[name], "parquet", marts[name].schema)
    return {name: spark.table(table) for name, table in tables.items()}


def read_published_tables(
    spark: SparkSession, database: str = DATABASE
) -> dict[str, DataFrame]:
    """Read the nine marts previously published to ``database``."""
    return {name: spark.table(f"`{database}`.`{name}`") for name in MARTS}


def publish_warehouse(
    warehouse: Warehouse, database: str = DATABASE
) -> dict[str, DataFrame]:
    """Build the marts from the warehouse's plays and artists and publish them as tables in its ``marts`` directory."""
    marts = build_marts(
        warehouse.plays.read(), warehouse.artists.read(), share_work=True
    )
    return publish_tables(marts, warehouse.location("marts"), database)


def summarize_marts(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per mart with its row count, distinct listener count and total plays."""
    summaries = (
        mart.agg(
            *named(
                mart=f"'{name}'",
                row_count="count(*)",
                listener_count="count(DISTINCT listener_id)",
                play_total=(
                    "coalesce(sum(play_count), 0)"
                    if "play_count" in mart.columns
                    else "count(*)"
                ),
            )
        )
        for name, mart in marts.items()
    )
    return reduce(DataFrame.union, summaries)
