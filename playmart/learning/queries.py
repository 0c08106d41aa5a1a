"""Queries that train the models on a directory of input tables.

Models that can be evaluated on held-out data log their metrics. The metrics are also attached as metadata on the
prediction column, such as ``result.schema["predicted_genre"].metadata``, and are written with the result.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.times import timestamp_literal
from playmart.learning.embeddings import embed_tracks
from playmart.learning.genre_inference import evaluate_genre_accuracy, infer_genres
from playmart.learning.lapse import area_under_roc, predict_churn
from playmart.learning.recommendations import Recommender, evaluate_hit_rates
from playmart.learning.taste_clusters import cluster_profiles, build_genre_profiles
from playmart.report_dates import LAPSE_CUTOFF, RECOMMENDATION_CUTOFF
from playmart.session import materialize
from playmart.sources.inputs import read_table, read_tables

logger = logging.getLogger(__name__)


def recommend_tracks(
    spark: SparkSession, data_dir: str, cutoff: datetime = RECOMMENDATION_CUTOFF
) -> DataFrame:
    """Recommend ten unheard tracks per listener, training on the plays before ``cutoff``."""
    plays = read_table(spark, data_dir, "plays")
    before_cutoff = F.col("played_at") < timestamp_literal(cutoff)
    model = Recommender.fit(plays.filter(before_cutoff))
    recommendations = materialize(model.recommend(), "recommendations")
    metrics = evaluate_hit_rates(
        model, recommendations, plays.filter(~before_cutoff)
    ).first()
    return _attach_metrics(recommendations, "track_id", metrics.asDict())


def listener_taste_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listeners into eight clusters by genre distribution."""
    plays, artists = read_tables(spark, data_dir, "plays", "artists")
    return cluster_profiles(build_genre_profiles(plays, artists))


def infer_artist_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the main genre of every played artist from their listeners."""
    plays, artists = read_tables(spark, data_dir, "plays", "artists")
    predictions = materialize(infer_genres(plays, artists), "genre-predictions")
    return _attach_metrics(
        predictions,
        "predicted_genre",
        evaluate_genre_accuracy(predictions).first().asDict(),
    )


def predict_listener_lapse(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = LAPSE_CUTOFF,
    training_cutoffs: int | None = None,
) -> DataFrame:
    """Predict the probability that each recently active listener has no plays in the 30 days from ``cutoff``.

    The model is trained on the full history, or on only the latest ``training_cutoffs`` 30-day periods.
    """
    predictions = predict_churn(
        read_table(spark, data_dir, "plays"), cutoff, training_cutoffs
    )
    return _attach_metrics(
        predictions,
        "lapse_probability",
        {"area_under_roc": area_under_roc(predictions)},
    )


def track_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an embedding for each track, for similarity search and radio queues."""
    return embed_tracks(read_table(spark, data_dir, "plays"))


def _attach_metrics(result: DataFrame, column: str, metrics: dict) -> DataFrame:
    logger.info("Held-out figures of %s: %s", column, metrics)
    return result.withMetadata(column, metrics)
