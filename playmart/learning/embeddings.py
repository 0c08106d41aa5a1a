"""Track embeddings that place tracks from the same listening sessions close together.

Each track starts with a random vector that is iteratively replaced by the weighted mean of its neighbours
in the transition graph. After ``s`` steps the vector is a random projection of its ``s``-step transition
probabilities (Chen et al., "Fast and Accurate Network Embeddings via Very Sparse Random Projection", 2019).
Unlike word2vec, the model need not fit in one machine's memory: each step is a join and an aggregation.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions import named
from playmart.insights.tracks import track_transitions
from playmart.operators.buckets import (
    find_bucket_labels,
    joining_within_buckets,
    write_buckets,
)
from playmart.operators.plays import filter_plays_with_track
from playmart.session import materialize, releasing_shuffles

# A play adds at most two edges. Smaller blocks mean smaller tasks, but each vector is replicated to more blocks.
_PLAYS_PER_BLOCK = 3_000_000


def embed_tracks(plays: DataFrame, dimensions: int = 32, steps: int = 4) -> DataFrame:
    """Compute a unit-length ``embedding`` per track, for comparison by dot product.

    ``transition_count`` is the number of supporting transitions; 0 means none to or from another track.
    """
    transition_edges = (
        track_transitions(plays)
        .filter("src != dst")
        .selectExpr("stack(2, src, dst, dst, src) AS (track_id, neighbour)", "weight")
    )
    # Add a self-loop to each track. Otherwise two tracks connected only to each other would swap
    # vectors on every step instead of converging.
    self_loops = (
        filter_plays_with_track(plays)
        .selectExpr("track_id", "track_id AS neighbour", "1L")
        .distinct()
    )
    # Edges are bucketed by track once. After that only vectors are shuffled, once to each block that needs them.
    spark = plays.sparkSession
    num_blocks = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(plays.count() / _PLAYS_PER_BLOCK),
    )
    bucket_labels = find_bucket_labels(spark, num_blocks)

    def hash_to_block(track_col: str) -> Column:
        return F.lit(bucket_labels)[
            F.pmod(F.xxhash64(track_col), F.lit(len(bucket_labels)))
        ]

    edges = write_buckets(
        transition_edges.union(self_loops).withColumn(
            "block", hash_to_block("track_id")
        ),
        "block",
        num_blocks,
        "track-links",
    )
    # Edges are symmetric, so a track's vector is needed in its neighbours' blocks.
    track_keys = ["block", "track_id"]
    target_blocks = edges.select(
        *track_keys, hash_to_block("neighbour").alias("target")
    ).distinct()
    targets_by_track = target_blocks.groupBy(*track_keys).agg(
        *named(targets="collect_list(target)")
    )
    routing_table = write_buckets(targets_by_track, "block", num_blocks, "routes")

    vector_cols = [f"x{i}" for i in range(dimensions)]
    agg_exprs = named(
        transition_count="sum(weight) - 1",
        **{x: f"float(sum(weight * {x}) / sum(weight))" for x in vector_cols},
    )
    init_exprs = (
        f"xxhash64(neighbour, {i}) / {2**63}D AS {x}" for i, x in enumerate(vector_cols)
    )
    pack_expr = f"array({', '.join(vector_cols)}) AS vector"
    unpack_exprs = [f"vector[{i}] AS {x}" for i, x in enumerate(vector_cols)]
    vectors = edges.selectExpr("*", *init_exprs).groupBy(*track_keys).agg(*agg_exprs)
    with joining_within_buckets(spark), releasing_shuffles(spark):
        for _ in range(steps - 1):
            routed_vectors = vectors.selectExpr(*track_keys, pack_expr).join(
                routing_table.hint("merge"), track_keys
            )
            materialized = materialize(routed_vectors.drop("block"), "track-vectors")
            messages = materialized.selectExpr(
                "explode(targets) AS block", "track_id AS neighbour", "vector"
            )
            neighbour_vectors = edges.join(
                messages.repartition(num_blocks, "block").hint("merge"),
                ["block", "neighbour"],
            )
            vectors = (
                neighbour_vectors.selectExpr(*track_keys, "weight", *unpack_exprs)
                .groupBy(*track_keys)
                .agg(*agg_exprs)
            )

        norm_expr = f"sqrt({' + '.join(f'{x} * {x}' for x in vector_cols)}) AS norm"
        embedding_expr = f"array({', '.join(f'float({x} / norm)' for x in vector_cols)}) AS embedding"
        return materialize(
            vectors.selectExpr("*", norm_expr).selectExpr(
                "track_id", "transition_count", embedding_expr
            ),
            "embeddings",
        )
