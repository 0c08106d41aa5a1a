"""Each embedding iteration shuffles only vectors, not edges or partial sums."""

import pytest

from playmart.learning.embeddings import embed_tracks
from playmart.session import materialize
from tests.support import frame, get_physical_plan, play

SESSION_PLAYS = [
    play(f"2024-02-05 00:{minute:02}", f"t{minute * minute % 37}")
    for minute in range(60)
]


def test_each_iteration_shuffles_once(spark, as_if_large, monkeypatch):
    def materialize_spy(df, purpose):
        shuffle_counts.append(get_physical_plan(df).count("Exchange"))
        return materialize(df, purpose)

    shuffle_counts = []
    monkeypatch.setattr("playmart.learning.embeddings.materialize", materialize_spy)
    embed_tracks(frame(spark, "plays", SESSION_PLAYS), dimensions=4, steps=3)
    assert shuffle_counts == [0, 1, 1]


def test_embeddings_are_independent_of_block_count(spark, as_if_large, monkeypatch):
    def compute_embeddings():
        rows = embed_tracks(
            frame(spark, "plays", SESSION_PLAYS), dimensions=4, steps=2
        ).collect()
        return {row.track_id: row.embedding for row in rows}

    baseline = compute_embeddings()
    monkeypatch.setattr("playmart.learning.embeddings._PLAYS_PER_BLOCK", 2)
    assert compute_embeddings() == {
        track: pytest.approx(vector, abs=1e-6) for track, vector in baseline.items()
    }
