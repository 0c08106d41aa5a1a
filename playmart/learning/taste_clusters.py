"""Cluster listeners by genre distribution."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playmart.artists.by_name import count_artists_by_main_genre
from playmart.functions import named
from playmart.operators.joins import lookup_join
from playmart.operators.plays import filter_plays_with_artist
from playmart.operators.ranking import number_rows
from playmart.session import materialize

NUM_CLUSTERS = 8
MAX_ITERATIONS = 50


def build_genre_profiles(plays: DataFrame, artists: DataFrame) -> DataFrame:
    """Return each listener's total ``genre_plays`` and a sparse ``profile`` vector of each main genre's share."""
    genres = count_artists_by_main_genre(artists).filter("genre IS NOT NULL")
    genre_indices = number_rows(genres.select("genre").distinct(), ["genre"], "axis")
    artist_genres = materialize(
        genres.join(genre_indices, "genre").drop("genre"), "genre-axes"
    )
    play_counts = (
        filter_plays_with_artist(plays).groupBy("listener_id", "artist_name").count()
    )
    profile = _sparse_vector(
        genre_indices.count(),
        "mix.axis",
        "transform(mix.plays, plays -> plays / genre_plays)",
    )
    return (
        lookup_join(
            play_counts, artist_genres, ["artist_name"], spread_by=["listener_id"]
        )
        .groupBy("listener_id", *named(axis="axis - 1"))
        .agg(*named(plays="sum(count * artist_count)"))
        .groupBy("listener_id")
        .agg(
            *named(
                genre_plays="sum(plays)",
                mix="sort_array(collect_list(struct(axis, plays)))",
            )
        )
        .select("listener_id", "genre_plays", profile.alias("profile"))
    )


def cluster_profiles(
    profiles: DataFrame, k: int = NUM_CLUSTERS, seed: int = 0
) -> DataFrame:
    """Return each listener's k-means ``cluster`` and Euclidean ``distance`` to its centroid."""
    points = materialize(profiles, "profiles")
    if points.isEmpty():
        return points.selectExpr(
            "listener_id", "genre_plays", "0 AS cluster", "0D AS distance"
        )

    k_means = KMeans(
        k=k,
        seed=seed,
        maxIter=MAX_ITERATIONS,
        featuresCol="profile",
        predictionCol="cluster",
    )
    assignments = k_means.fit(points).transform(points)
    # The model's centroids lag its assignments by one iteration, so recompute them.
    centroids = (
        assignments.groupBy("cluster")
        .agg(vector_to_array(Summarizer.mean(F.col("profile"))).alias("mean"))
        .selectExpr("*", f"{_sum_of_squares('mean')} AS mean_squares")
    )
    # A profile is zero for unplayed genres, so the difference there is just the centroid's value.
    played_sq = _sum_of_squares(
        "zip_with(own.values, own.indices, (share, i) -> share - mean[i])"
    )
    unplayed_sq = f"greatest(mean_squares - {_sum_of_squares('transform(own.indices, i -> mean[i])')}, 0)"
    return (
        assignments.withColumn("own", F.unwrap_udt("profile"))
        .join(F.broadcast(centroids), "cluster")
        .selectExpr(
            "listener_id",
            "genre_plays",
            "cluster",
            f"sqrt({played_sq} + {unplayed_sq}) AS distance",
        )
    )


def _sparse_vector(size: int, indices: str, values: str) -> Column:
    """Build an MLlib sparse vector. No built-in function creates one, but from_json can parse its storage format."""
    vector_struct = f"named_struct('type', 0, 'size', {size}, 'indices', {indices}, 'values', {values})"
    vector_json = F.expr(f"to_json(named_struct('vector', {vector_struct}))")
    return F.from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def _sum_of_squares(array: str) -> str:
    return f"aggregate({array}, 0D, (total, x) -> total + x * x)"
