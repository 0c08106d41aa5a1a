"""Tests for model accuracy on held-out data and for data leakage."""

from collections import Counter, defaultdict
from itertools import islice
from math import log

import numpy as np
import pytest
from pyspark.sql import functions as F

from playmart.insights.tracks import track_transitions
from playmart.learning import queries
from playmart.learning.embeddings import embed_tracks
from playmart.learning.genre_inference import evaluate_genre_accuracy, infer_genres
from playmart.learning.lapse import area_under_roc, predict_churn
from playmart.learning.recommendations import Recommender, evaluate_hit_rates
from playmart.learning.taste_clusters import cluster_profiles, build_genre_profiles
from playmart.report_dates import LAPSE_CUTOFF
from playmart.sources.inputs import read_table
from tests.support import artist, connect_duckdb, frame, play, collect_sorted


@pytest.fixture
def large_dir(data_root):
    return f"{data_root}/sf0.1"


def tracks_by_listener(data_dir, condition):
    sql = f"""
        SELECT listener_id, list(DISTINCT track_id) FROM plays
        WHERE track_id IS NOT NULL AND {condition} GROUP BY listener_id"""
    return {
        listener: set(tracks)
        for listener, tracks in connect_duckdb(data_dir).sql(sql).fetchall()
    }


def test_recommendations_beat_popularity_baseline_on_held_out_plays(spark, large_dir):
    train_tracks = tracks_by_listener(large_dir, "played_at < '2024-10-15'")
    test_tracks = tracks_by_listener(large_dir, "played_at >= '2024-10-15'")
    popularity = Counter(track for tracks in train_tracks.values() for track in tracks)
    ranked_tracks = sorted(popularity, key=lambda track: (-popularity[track], track))
    baseline = {
        listener: set(islice((t for t in ranked_tracks if t not in played), 10))
        for listener, played in train_tracks.items()
    }
    recommendations = defaultdict(set)
    recommendations_df = queries.recommend_tracks(spark, large_dir)
    for row in recommendations_df.collect():
        recommendations[row.listener_id].add(row.track_id)

    assert recommendations.keys() == train_tracks.keys()
    assert all(
        len(tracks) == 10 and not tracks & train_tracks[listener]
        for listener, tracks in recommendations.items()
    )
    hits = [
        sum(
            bool(top_k[listener] & test_tracks.get(listener, set()))
            for listener in train_tracks
        )
        for top_k in (recommendations, baseline)
    ]
    assert hits[0] > hits[1]
    baseline_hit_rate, hit_rate, listener_count = sorted(
        recommendations_df.schema["track_id"].metadata.values()
    )
    assert [
        hit_rate * listener_count,
        baseline_hit_rate * listener_count,
    ] == pytest.approx(hits)
    assert len(set().union(*recommendations.values())) >= 2 * len(
        set().union(*baseline.values())
    )


def test_recommendation_scores_match_brute_force_top_k(spark, as_if_large):
    rng = np.random.default_rng(0)
    counts = Counter(
        (int(rng.integers(12)), int(40 * rng.random() ** 2)) for _ in range(300)
    )
    counts.update((99, track) for track in range(38))
    plays = [
        play("2024-01-01", f"t{t}", f"Band {t % 6}", listener_id=listener)
        for listener, t in counts.elements()
    ]
    track_popularity = Counter(track for _, track in counts)

    expected = []
    for target_listener in sorted({listener for listener, _ in counts}):
        ratings = {
            t: int(100 * log(1 + n))
            for (listener, t), n in counts.items()
            if listener == target_listener
        }
        total = sum(ratings.values())
        artist_affinity = [
            sum(rating for t, rating in ratings.items() if t % 6 == artist_idx) / total
            for artist_idx in range(6)
        ]
        artist_popularity = [
            sum(n for t, n in track_popularity.items() if t % 6 == artist_idx)
            for artist_idx in range(6)
        ]
        candidates = [t for t in track_popularity if t not in ratings]
        scores = [
            track_popularity[t]
            * (
                artist_affinity[t % 6] / artist_popularity[t % 6]
                + 1 / track_popularity.total()
            )
            / 2
            for t in candidates
        ]
        expected += sorted(scores, reverse=True)[:5]

    recommendations_df = Recommender.fit(frame(spark, "plays", plays)).recommend(k=5)
    assert [score for *_, score in collect_sorted(recommendations_df)] == pytest.approx(
        expected
    )


def test_hit_rates_include_only_known_listeners_with_new_tracks(spark):
    train_tracks = {1: ["a1"], 2: ["a1", "a2", "b1"], 3: ["b1"], 4: ["b1"]}
    train_plays = [
        play(None, t, t[0], listener_id=listener)
        for listener, tracks in train_tracks.items()
        for t in tracks
    ]
    test_plays = [
        play(None, t, listener_id=listener)
        for listener, t in enumerate(["a2", "a1", "a1", "x", "a1"], start=1)
    ]
    model = Recommender.fit(frame(spark, "plays", train_plays))
    rates = evaluate_hit_rates(
        model, model.recommend(k=1), frame(spark, "plays", test_plays), k=1
    ).first()
    assert tuple(rates) == pytest.approx((3, 2 / 3, 1 / 3))


def test_taste_clusters_are_compact_with_correct_centroid_distances(spark, large_dir):
    counts = connect_duckdb(large_dir).sql("""
        SELECT listener_id, genres[1] AS genre, count(*) AS plays
        FROM plays JOIN artists ON trim(artist_name, ' ') = trim(split_part(artist_names, ',', 1), ' ')
        WHERE artist_names != '' AND genre IS NOT NULL GROUP BY ALL""")
    count_matrix = (
        counts.df()
        .pivot(index="listener_id", columns="genre", values="plays")
        .fillna(0)
        .sort_index()
    )
    profiles = count_matrix.div(count_matrix.sum(axis=1), axis=0).to_numpy()

    rows = collect_sorted(queries.listener_taste_clusters(spark, large_dir))
    listeners, genre_plays, clusters, distances = map(np.array, zip(*rows, strict=True))
    assert list(listeners) == list(count_matrix.index) and list(genre_plays) == list(
        count_matrix.sum(axis=1)
    )
    assert set(clusters) == set(range(8))
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(8)]
    )
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(rows)), clusters]
    )
    assert (centroid_distances.argmin(axis=1) == clusters).mean() >= 0.95
    assert (distances**2).sum() <= 0.95 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_fewer_listeners_than_clusters(spark):
    artist_by_listener = {1: "Alba", 2: "Alba", 3: "Nobody"}
    plays = frame(
        spark,
        "plays",
        [
            play(None, "t", name, listener_id=listener)
            for listener, name in artist_by_listener.items()
        ],
    )
    profiles = build_genre_profiles(
        plays, frame(spark, "artists", [artist("a", "Alba"), artist("b", " Alba")])
    )
    assert collect_sorted(cluster_profiles(profiles)) == [
        (1, 2, 0, 0.0),
        (2, 2, 0, 0.0),
    ]


def test_genre_accuracy_meets_threshold_and_improves_with_confidence(spark, large_dir):
    predictions = queries.infer_artist_genres(spark, large_dir)
    labeled_count, accuracy = evaluate_genre_accuracy(predictions).first()
    assert labeled_count >= 1000 and accuracy >= 0.6
    assert predictions.schema["predicted_genre"].metadata == pytest.approx(
        {"known": labeled_count, "accuracy": accuracy}
    )
    assert (
        evaluate_genre_accuracy(predictions.filter("confidence > 0.4")).first().accuracy
        > accuracy
    )
    assert predictions.filter(
        "predicted_genre IS NULL OR confidence NOT BETWEEN 0 AND 1"
    ).isEmpty()


def test_artist_genre_labels_do_not_leak_into_own_prediction(spark, odd_dir):
    plays = read_table(spark, odd_dir, "plays")
    artists = read_table(spark, odd_dir, "artists")
    before = (
        infer_genres(plays, artists)
        .filter("known_genre IS NOT NULL")
        .orderBy("artist_id")
        .collect()
    )
    for row, genres in zip(before, (["pop"], ["unheard of"], None), strict=False):
        is_target_artist = F.col("artist_id") == row.artist_id
        relabeled_artists = artists.withColumn(
            "genres", F.when(is_target_artist, F.lit(genres)).otherwise(F.col("genres"))
        )
        after = infer_genres(plays, relabeled_artists).filter(is_target_artist).first()
        assert (after.predicted_genre, after.confidence) == (
            row.predicted_genre,
            row.confidence,
        )


def test_artist_without_votes_falls_back_to_most_common_genre_of_other_artists(spark):
    plays = frame(
        spark,
        "plays",
        [play(None, "t", name, listener_id=i) for i, name in enumerate("AB")],
    )
    artists = frame(
        spark,
        "artists",
        [artist("a", "A", ["folk"]), artist("b", "B", [""]), artist("c", "C")],
    )
    assert collect_sorted(infer_genres(plays, artists)) == [
        ("a", "folk", None, 0.0),
        ("b", None, "folk", 0.0),
    ]


def test_churn_model_meets_auc_and_calibration_thresholds(spark, large_dir):
    predictions = queries.predict_listener_lapse(spark, large_dir)
    ground_truth = connect_duckdb(large_dir).sql("""
        SELECT listener_id, count(*) FILTER (played_at < '2024-12-15') AS recent,
            max(played_at) < '2024-12-15'
        FROM plays WHERE played_at >= '2024-09-16' AND played_at < '2025-01-14'
        GROUP BY 1 HAVING recent > 0 ORDER BY 1""")
    assert (
        collect_sorted(predictions.drop("lapse_probability")) == ground_truth.fetchall()
    )
    auc = area_under_roc(predictions)
    assert auc >= 0.75 and predictions.schema["lapse_probability"].metadata == {
        "area_under_roc": pytest.approx(auc)
    }
    assert (
        abs(predictions.selectExpr("avg(lapse_probability - int(lapsed))").first()[0])
        <= 0.1
    )


def test_plays_at_or_after_cutoff_do_not_leak_into_churn_probability(spark, data_root):
    plays = read_table(spark, f"{data_root}/sf0.01", "plays")
    with_future, without_future = (
        dict(
            collect_sorted(
                predict_churn(df, LAPSE_CUTOFF), "listener_id", "lapse_probability"
            )
        )
        for df in (plays, plays.filter("played_at < TIMESTAMP_NTZ '2024-12-15'"))
    )
    assert with_future == pytest.approx(without_future, abs=1e-9)


def test_churn_model_trains_on_full_history_unless_cutoffs_are_limited(spark):
    plays = frame(
        spark, "plays", [play("2020-01-01", listener_id=2), play("2024-12-14")]
    )
    for training_cutoffs, base_rate in [(None, 4 / 5), (8, 1 / 2)]:
        assert collect_sorted(
            predict_churn(plays, LAPSE_CUTOFF, training_cutoffs), "lapse_probability"
        ) == [base_rate]


def test_churn_probability_defaults_to_half_without_training_history(spark):
    timestamps = ["2024-12-14 23:59:59.999999", "2025-01-14", None]
    plays = frame(
        spark, "plays", [*map(play, timestamps), play("2024-12-15", listener_id=2)]
    )
    assert collect_sorted(predict_churn(plays, LAPSE_CUTOFF)) == [(1, 1, True, 0.5)]


def test_embeddings_score_held_out_transitions_above_random_pairs(spark, large_dir):
    plays = read_table(spark, large_dir, "plays")
    train_plays = plays.filter("listener_id % 5 != 0")
    test_plays = plays.filter("listener_id % 5 = 0")
    vectors = dict(collect_sorted(embed_tracks(train_plays), "track_id", "embedding"))
    test_transitions = collect_sorted(
        track_transitions(test_plays).filter("src != dst"), "src", "dst"
    )
    pairs = np.array(
        [
            (vectors[a], vectors[b])
            for a, b in test_transitions
            if a in vectors and b in vectors
        ]
    )
    src_vectors = pairs[:, 0]
    dst_vectors = pairs[:, 1]
    shuffled = np.random.default_rng(0).permutation(dst_vectors)
    assert np.linalg.norm(src_vectors, axis=1) == pytest.approx(1, abs=1e-5)
    assert (
        (src_vectors * dst_vectors).sum(axis=1) > (src_vectors * shuffled).sum(axis=1)
    ).mean() >= 0.8


def test_every_track_gets_an_embedding_even_without_a_session(spark):
    plays = [
        play("2024-01-01 10:00", "a"),
        play("2024-01-01 10:03", "b"),
        play(None, "c"),
        play(None, None),
    ]
    a, b, c = collect_sorted(embed_tracks(frame(spark, "plays", plays), dimensions=8))
    assert [row[:2] for row in (a, b, c)] == [("a", 1), ("b", 1), ("c", 0)]
    assert a[2] == b[2] != c[2] and len(c[2]) == 8
