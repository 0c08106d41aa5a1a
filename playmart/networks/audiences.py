"""Artist similarity, artist PageRank and listener similarity derived from play history."""

from pyspark.sql import DataFrame

from playmart.functions import named
from playmart.functions.text import lead_artist
from playmart.operators.graphs import page_rank
from playmart.operators.joins import lookup_join
from playmart.operators.plays import (
    LEADERBOARD_SIZE,
    MOST_PLAYED_FIRST,
    play_measures,
    filter_plays_with_artist,
    filter_plays_with_track,
)
from playmart.operators.ranking import top_k
from playmart.operators.sequences import (
    SESSION_GAP,
    count_transitions,
    deduplicate_by_timestamp,
)
from playmart.operators.set_similarity import find_similar_sets
from playmart.session import materialize

MIN_SHARED_FANS = 2


def find_related_artists(plays: DataFrame, k: int = 10) -> DataFrame:
    """Return each artist's top ``k`` related artists, ranked by the Jaccard similarity of their fans.

    A listener is a fan of their all-time top 50 artists. This bounds the work: each listener contributes
    at most 1,225 artist pairs regardless of play count, and fans are never paired with each other.
    """
    totals = (
        filter_plays_with_artist(plays)
        .groupBy("listener_id", "artist_name")
        .agg(*play_measures())
    )
    top_artists = top_k(
        totals, ["listener_id"], f"{MOST_PLAYED_FIRST}, artist_name", LEADERBOARD_SIZE
    )
    fans = materialize(top_artists.select("listener_id", "artist_name"), "fans")
    fan_counts = (
        fans.groupBy("artist_name")
        .agg(*named(fans="count(*)"))
        .filter(f"fans >= {MIN_SHARED_FANS}")
    )
    related = (
        lookup_join(fans, fan_counts, ["artist_name"], spread_by=["listener_id"])
        .groupBy("listener_id")
        .agg(*named(chart="sort_array(collect_list(struct(artist_name, fans)))"))
        .selectExpr("chart", "posexplode(chart) AS (i, one)")
        .selectExpr("one", f"explode(slice(chart, i + 2, {LEADERBOARD_SIZE})) AS other")
        .groupBy(
            *named(
                a="one.artist_name",
                b="other.artist_name",
                summed_fans="one.fans + other.fans",
            )
        )
        .agg(*named(shared_fans="count(*)"))
        .filter(f"shared_fans >= {MIN_SHARED_FANS}")
        .selectExpr(
            "stack(2, a, b, b, a) AS (artist_name, related_name)",
            "shared_fans",
            "shared_fans / (summed_fans - shared_fans) AS similarity",
        )
    )
    ranked = top_k(
        related, ["artist_name"], "similarity DESC, shared_fans DESC, related_name", k
    )
    return ranked.select(
        "artist_name", "rank", "related_name", "shared_fans", "similarity"
    )


def compute_artist_page_rank(plays: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute PageRank for lead artists over artist-to-artist transitions within a session."""
    artist_plays = materialize(
        deduplicate_by_timestamp(plays, lead_artist()), "artist-steps"
    )
    transitions = materialize(
        count_transitions(artist_plays, SESSION_GAP).filter("src != dst"),
        "artist-moves",
    )
    scores = page_rank(
        artist_plays.selectExpr("value AS node").distinct(), transitions, iterations
    )
    return scores.withColumnRenamed("node", "artist_name")


def find_similar_listeners(
    plays: DataFrame, threshold: float = 0.5, min_tracks: int = 10
) -> DataFrame:
    """Return listener pairs whose track sets have a Jaccard similarity of at least ``threshold``."""
    listener_tracks = (
        filter_plays_with_track(plays)
        .selectExpr("listener_id AS set_id", "track_id AS item")
        .distinct()
    )
    pairs = find_similar_sets(listener_tracks, threshold, min_tracks)
    return pairs.toDF("listener_a", "listener_b", "shared_tracks", "similarity")
