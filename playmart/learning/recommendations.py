"""Recommend unheard tracks based on play counts.

The model assumes that a listener either picks an artist in proportion to how much they have played that artist,
or browses the whole catalog, and then picks a track in proportion to its audience (distinct listeners):

    score = audience(track) * (affinity(listener, artist) / audience(artist) + 1 / audience(all)) / 2

Every track therefore belongs to two candidate pools (the ``shelf`` column): its artist's pool and the global
pool. A pool's ranking is the same for all listeners, so if a listener has heard ``h`` of its tracks, their top
``k`` unheard tracks are among the first ``h + k``. Scoring only those candidates gives the exact top ``k`` at a
cost linear in the number of distinct listener-track pairs.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions import named
from playmart.functions.text import lead_artist
from playmart.operators.joins import SMALL_SALT_COUNT, lookup_join
from playmart.operators.plays import liking, filter_plays_with_track
from playmart.operators.ranking import number_rows, top_k
from playmart.session import materialize

# Artist pool ids are odd hashes, so they cannot collide with the global pool id.
_GLOBAL_CANDIDATE_POOL = 0

# A listener's candidates are generated in blocks of this size, which are distributed across partitions.
_BLOCK_SIZE = 4096

# Approximate upper bound on the candidates scored per task, regardless of the total.
_CANDIDATES_PER_TASK = 500_000


@dataclass(frozen=True)
class Recommender:
    """A fitted track recommendation model.

    ``heard`` holds the played listener-track pairs, ``shelves`` the tracks of each candidate pool at
    consecutive ``position`` values, and ``tastes`` each listener's affinity for each pool.
    """

    heard: DataFrame
    shelves: DataFrame
    tastes: DataFrame

    @classmethod
    def fit(cls, plays: DataFrame) -> "Recommender":
        interactions = materialize(
            filter_plays_with_track(plays)
            .groupBy("listener_id", "track_id")
            .agg(liking(), F.min(F.xxhash64(lead_artist())).alias("artist")),
            "heard",
        )
        tracks = interactions.groupBy("track_id").agg(
            *named(
                audience="count(*)",
                shelves=f"array({_GLOBAL_CANDIDATE_POOL}, min(artist) | 1)",
            )
        )
        pool_tracks = tracks.selectExpr(
            "explode(shelves) AS shelf", "track_id", "audience"
        )
        pools = number_rows(
            pool_tracks, ["shelf", F.desc("audience"), "track_id"], "position"
        )
        return cls(
            interactions,
            pools,
            _compute_listener_affinities(interactions, tracks, pools),
        )

    def recommend(self, k: int = 10) -> DataFrame:
        """Return each listener's top ``k`` unheard tracks (or all, if fewer remain) with rank and score."""
        return self._best_unheard(self.tastes, k)

    def most_popular(self, k: int = 10) -> DataFrame:
        """Return the popularity baseline: each listener's top unheard tracks by audience, with ties broken by id."""
        return self._best_unheard(
            self.tastes.filter(f"shelf = {_GLOBAL_CANDIDATE_POOL}"), k
        )

    def _best_unheard(self, affinities: DataFrame, k: int) -> DataFrame:
        range_end = f"least(last, first + heard_count + {k} - 1) AS last"
        ranges = materialize(
            affinities.selectExpr("listener_id", "pull", "first", range_end),
            "candidate-spans",
        )
        # By default Spark would size partitions by the ranges, which are far smaller than the exploded candidates.
        total = ranges.selectExpr("sum(last - first + 1)").first()[0] or 0
        num_tasks = max(
            ranges.sparkSession.sparkContext.defaultParallelism,
            math.ceil(total / _CANDIDATES_PER_TASK),
        )
        positions = (
            ranges.selectExpr(
                "*", f"explode(sequence(first, last, {_BLOCK_SIZE})) AS block"
            )
            .repartition(num_tasks, "listener_id", "block")
            .selectExpr(
                "*",
                f"explode(sequence(block, least(block + {_BLOCK_SIZE - 1}, last))) AS position",
            )
        )
        tracks = self.shelves.drop("shelf")
        keys = ["listener_id", "track_id"]
        scored = (
            lookup_join(
                positions,
                tracks,
                ["position"],
                spread_by=["listener_id"],
                salts=SMALL_SALT_COUNT,
            )
            .selectExpr(*keys, "pull * audience AS score")
            .repartition(num_tasks, *keys)
            .groupBy(*keys)
            .agg(*named(score="max(score)"))
            .join(
                self.heard.select(*keys).repartition(num_tasks, *keys).hint("merge"),
                keys,
                "left_anti",
            )
        )
        top_tracks = top_k(scored, ["listener_id"], "score DESC, track_id", k)
        return top_tracks.select("listener_id", "rank", "track_id", "score")


def _compute_listener_affinities(
    interactions: DataFrame, tracks: DataFrame, pools: DataFrame
) -> DataFrame:
    """Return one row per listener and pool they have played from, with the pool's ``first`` and ``last`` position,
    the listener's ``heard_count`` in it, and ``pull``, the weight that converts a track's audience into a score.
    """
    usage = materialize(
        lookup_join(
            interactions,
            tracks,
            ["track_id"],
            spread_by=["listener_id"],
            salts=SMALL_SALT_COUNT,
        )
        .selectExpr("listener_id", "explode(shelves) AS shelf", "liking")
        .groupBy("listener_id", "shelf")
        .agg(*named(liking="sum(liking)", heard_count="count(*)")),
        "shelf-usage",
    )
    listener_totals = usage.filter(f"shelf = {_GLOBAL_CANDIDATE_POOL}").selectExpr(
        "listener_id", "liking AS overall"
    )
    pool_stats = pools.groupBy("shelf").agg(
        *named(
            first="min(position)", last="max(position)", shelf_audience="sum(audience)"
        )
    )
    affinities = lookup_join(
        usage, listener_totals, ["listener_id"], spread_by=["shelf"]
    )
    affinities = lookup_join(
        affinities,
        pool_stats,
        ["shelf"],
        spread_by=["listener_id"],
        salts=SMALL_SALT_COUNT,
    )
    artist_weight = (
        f"if(shelf = {_GLOBAL_CANDIDATE_POOL}, 0, liking / overall / shelf_audience)"
    )
    return affinities.selectExpr(
        "*", f"({artist_weight} + 1 / {max(interactions.count(), 1)}) / 2 AS pull"
    )


def evaluate_hit_rates(
    model: Recommender, recommendations: DataFrame, test_plays: DataFrame, k: int = 10
) -> DataFrame:
    """Return a single row with ``test_listeners``, ``hit_rate`` and ``baseline_hit_rate``.

    Test listeners are those seen in training who play a previously unheard track in ``test_plays``. A listener
    counts as a hit if they play at least one track that was recommended to them.
    """
    keys = ["listener_id", "track_id"]
    new_pairs = (
        filter_plays_with_track(test_plays)
        .select(*keys)
        .distinct()
        .join(model.heard, keys, "left_anti")
    )
    return (
        new_pairs.join(recommendations.selectExpr(*keys, "1 AS hit"), keys, "left")
        .join(
            model.most_popular(k).selectExpr(*keys, "1 AS baseline_hit"), keys, "left"
        )
        .groupBy("listener_id")
        .agg(
            *named(
                hit="coalesce(max(hit), 0)",
                baseline_hit="coalesce(max(baseline_hit), 0)",
            )
        )
        .join(model.heard.select("listener_id").distinct(), "listener_id", "left_semi")
        .agg(
            *named(
                test_listeners="count(*)",
                hit_rate="avg(hit)",
                baseline_hit_rate="avg(baseline_hit)",
            )
        )
    )
