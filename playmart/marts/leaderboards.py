"""Each listener's top tracks, artists and genres, per calendar period or rolling window.

Plays are aggregated before dimension joins, and the top-k limit is applied before the final shuffle, to
avoid skew from highly active listeners and popular artists.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.artists.by_name import count_artists_by_main_genre, namesakes
from playmart.functions import named
from playmart.functions.times import total_duration_columns
from playmart.operators.joins import SMALL_SALT_COUNT, lookup_join
from playmart.operators.periods import RollingScope, Scope
from playmart.operators.plays import (
    LEADERBOARD_SIZE,
    MOST_PLAYED_FIRST,
    latest_play,
    filter_plays_with_artist,
    filter_plays_with_track,
)
from playmart.operators.ranking import top_k

_TRACK_ORDER = "track_name NULLS LAST, track_id"


def build_track_dimension(plays: DataFrame) -> DataFrame:
    """Return each track's name, artists and album cover from its latest play across all listeners."""
    latest = latest_play(["artist_names", "album_cover_url", "track_name"])
    return (
        filter_plays_with_track(plays)
        .groupBy("track_id")
        .agg(latest, *named(last_played_at="max(played_at)"))
        .select(
            "track_id",
            "latest.track_name",
            "latest.artist_names",
            "latest.album_cover_url",
            "last_played_at",
        )
    )


def get_track_details(plays: DataFrame) -> DataFrame:
    """Return the artists and album cover from the latest play for each listener and track."""
    return (
        filter_plays_with_track(plays)
        .groupBy("listener_id", "track_id")
        .agg(latest_play(["artist_names", "album_cover_url"]))
        .select(
            "listener_id", "track_id", "latest.artist_names", "latest.album_cover_url"
        )
    )


def top_tracks(plays: DataFrame, scope: Scope, k: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return each listener's top ``k`` tracks. A renamed track has one row per name.

    Artists and album cover come from the listener's latest play of the track overall, even for earlier periods.
    """
    track_plays = filter_plays_with_track(plays)
    tie_breakers = _TRACK_ORDER
    entity_columns = ["track_id", "track_name"]
    detail_columns = ["artist_names", "album_cover_url"]
    if isinstance(scope, RollingScope):
        enriched = _rank_totals(
            scope.totals(track_plays, entity_columns, detail_columns),
            scope,
            tie_breakers,
            k,
        )
    else:
        ranked = _rank_totals(
            scope.totals(track_plays, entity_columns), scope, tie_breakers, k
        )
        enriched = ranked.join(
            get_track_details(plays), ["listener_id", "track_id"], "left"
        )
    return _select_leaderboard_columns(
        enriched, scope, [*entity_columns, *detail_columns]
    )


def artist_totals(plays: DataFrame, scope: Scope) -> DataFrame:
    """Aggregate plays by listener, scope and lead artist, as input to both the artist and genre rankings."""
    return scope.totals(filter_plays_with_artist(plays), ["artist_name"])


def top_artists(
    plays: DataFrame, artists: DataFrame, scope: Scope, k: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return each listener's top ``k`` lead artists with images. Artists who share a name are ranked separately."""
    return rank_artists(artist_totals(plays, scope), artists, scope, k)


def top_genres(
    plays: DataFrame, artists: DataFrame, scope: Scope, k: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return each listener's top ``k`` genres.

    A play counts once towards the main genre of each artist whose name matches its lead artist.
    Rolling windows are anchored before plays without a genre are filtered out.
    """
    return rank_genres(artist_totals(plays, scope), artists, scope, k)


def rank_artists(
    totals: DataFrame, artists: DataFrame, scope: Scope, k: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Compute :func:`top_artists` from the output of :func:`artist_totals`."""
    with_image = lookup_join(
        totals,
        namesakes(artists, k),
        ["artist_name"],
        "left",
        spread_by=["listener_id"],
    )
    return _build_artist_chart(with_image, scope, k)


def rank_genres(
    totals: DataFrame, artists: DataFrame, scope: Scope, k: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Compute :func:`top_genres` from the output of :func:`artist_totals`."""
    with_genre = lookup_join(
        totals,
        count_artists_by_main_genre(artists),
        ["artist_name"],
        spread_by=["listener_id"],
    )
    return _build_genre_leaderboard(with_genre, scope, k)


def heard_artists(
    plays: DataFrame, artists: DataFrame, k: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return each listener's lead artists that exist in the dimension, with ``namesakes`` and ``genres`` arrays.

    Plays are deduplicated by listener and artist name before the dimension join.
    """
    images = (
        namesakes(artists, k)
        .groupBy("artist_name")
        .agg(*named(namesakes="collect_list(struct(artist_id, image_url))"))
    )
    genres = (
        count_artists_by_main_genre(artists)
        .groupBy("artist_name")
        .agg(*named(genres="collect_list(struct(genre, artist_count))"))
    )
    lookup = images.join(genres, "artist_name", "left")
    listener_artists = (
        filter_plays_with_artist(plays).select("listener_id", "artist_name").distinct()
    )
    return lookup_join(
        listener_artists,
        lookup,
        ["artist_name"],
        spread_by=["listener_id"],
        salts=SMALL_SALT_COUNT,
    )


def enrich_with_artists(plays: DataFrame, listener_artists: DataFrame) -> DataFrame:
    """Join plays that have an artist to the output of :func:`heard_artists`. Both inputs are bucketed by listener.

    The ``namesakes`` and ``genres`` arrays are populated on only one play per listener and artist name, which
    is sufficient for all artist and genre leaderboards.
    """
    play_columns = ["listener_id", "artist_name", "played_at", "duration_ms"]
    array_columns = ["namesakes", "genres"]
    is_first_play = "row_number() OVER (PARTITION BY listener_id, artist_name ORDER BY played_at, duration_ms) = 1"
    artist_plays = filter_plays_with_artist(plays).selectExpr(
        *play_columns, f"{is_first_play} AS carries"
    )
    enriched = artist_plays.join(
        listener_artists.hint("merge"), ["listener_id", "artist_name"], "left"
    )
    return enriched.select(
        *play_columns,
        *named(**{name: f"if(carries, {name}, NULL)" for name in array_columns}),
    )


def bucketed_top_tracks(
    plays: DataFrame, scope: Scope, k: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Compute :func:`top_tracks` without a shuffle from plays bucketed by listener."""
    detail_columns = ["artist_names", "album_cover_url"]
    latest_first = ", ".join(
        [
            "played_at DESC NULLS FIRST",
            *(f"{name} NULLS LAST" for name in detail_columns),
        ]
    )
    window = f"OVER (PARTITION BY listener_id, track_id ORDER BY {latest_first} ROWS UNBOUNDED PRECEDING)"
    enriched = filter_plays_with_track(plays).withColumns(
        {name: F.expr(f"first({name}) {window}") for name in detail_columns}
    )
    entity_columns = ["track_id", "track_name", *detail_columns]
    return _select_leaderboard_columns(
        _rank_totals(scope.totals(enriched, entity_columns), scope, _TRACK_ORDER, k),
        scope,
        entity_columns,
    )


def bucketed_top_artists(
    enriched_plays: DataFrame, scope: Scope, k: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Compute :func:`top_artists` without a shuffle from :func:`enrich_with_artists` output bucketed by listener."""
    totals = _aggregate_with_attribute(enriched_plays, "namesakes", scope)
    return _build_artist_chart(
        totals.selectExpr("* EXCEPT (namesakes)", "inline_outer(namesakes)"), scope, k
    )


def bucketed_top_genres(
    enriched_plays: DataFrame, scope: Scope, k: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Compute :func:`top_genres` without a shuffle from :func:`enrich_with_artists` output bucketed by listener."""
    totals = _aggregate_with_attribute(enriched_plays, "genres", scope)
    return _build_genre_leaderboard(
        totals.selectExpr("* EXCEPT (genres)", "inline(genres)"), scope, k
    )


def _aggregate_with_attribute(
    enriched_plays: DataFrame, attribute: str, scope: Scope
) -> DataFrame:
    first_non_null = F.expr(
        f"first({attribute}) IGNORE NULLS OVER (PARTITION BY listener_id, artist_name)"
    )
    return scope.totals(
        enriched_plays.withColumn(attribute, first_non_null), ["artist_name", attribute]
    )


def _build_artist_chart(with_image: DataFrame, scope: Scope, k: int) -> DataFrame:
    ranked = _rank_totals(with_image, scope, "artist_name, artist_id", k)
    renamed = ranked.withColumnRenamed("artist_name", "artist_names")
    return _select_leaderboard_columns(renamed, scope, ["artist_names", "image_url"])


def _build_genre_leaderboard(with_genre: DataFrame, scope: Scope, k: int) -> DataFrame:
    genre_totals = with_genre.groupBy("listener_id", *scope.keys, "genre").agg(
        *named(
            play_count="sum(play_count * artist_count)",
            total_duration_ms="sum(total_duration_ms * artist_count)",
            last_played_at="max(last_played_at)",
        )
    )
    return _select_leaderboard_columns(
        _rank_totals(genre_totals, scope, "genre NULLS LAST", k), scope, ["genre"]
    )


def _rank_totals(
    totals: DataFrame, scope: Scope, tie_breakers: str, k: int
) -> DataFrame:
    return top_k(
        totals, ["listener_id", *scope.keys], f"{MOST_PLAYED_FIRST}, {tie_breakers}", k
    )


def _select_leaderboard_columns(
    ranked: DataFrame, scope: Scope, entity_columns: Sequence[str]
) -> DataFrame:
    return ranked.select(
        "listener_id",
        *scope.keys,
        scope.label(),
        *entity_columns,
        "play_count",
        *total_duration_columns(),
        "last_played_at",
        "rank",
    )
