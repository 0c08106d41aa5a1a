"""Entry points that compute the network reports from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from playmart.networks import audiences
from playmart.networks.collaborations import (
    build_collaboration_graph,
    compute_hub_distances,
    find_artist_components,
)
from playmart.sources.inputs import read_table


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group artists into connected components based on shared track credits."""
    return find_artist_components(
        build_collaboration_graph(read_table(spark, data_dir, "snapshots"))
    )


def collaboration_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's collaboration distance from the artist with the most collaborators."""
    return compute_hub_distances(
        build_collaboration_graph(read_table(spark, data_dir, "snapshots"))
    )


def related_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each artist, return the ten artists with the most similar set of fans."""
    return audiences.find_related_artists(read_table(spark, data_dir, "plays"))


def artist_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score artists by PageRank over artist-to-artist listening transitions."""
    return audiences.compute_artist_page_rank(read_table(spark, data_dir, "plays"))


def similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listener pairs with high track overlap, such as duplicate accounts."""
    return audiences.find_similar_listeners(read_table(spark, data_dir, "plays"))
