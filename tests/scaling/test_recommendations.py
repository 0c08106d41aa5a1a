"""Task count grows with the number of candidates while task size stays bounded."""

import re

from playmart.learning.recommendations import Recommender
from tests.support import frame, get_physical_plan, play, collect_sorted


def test_candidates_are_scored_in_tasks_of_bounded_size(
    spark, as_if_large, monkeypatch
):
    model = Recommender.fit(
        frame(
            spark,
            "plays",
            [play("2024-02-05", f"t{i}", listener_id=i) for i in range(70)],
        )
    )
    baseline = collect_sorted(model.recommend())
    # Each listener has 11 candidates in each of two candidate lists.
    monkeypatch.setattr("playmart.learning.recommendations._CANDIDATES_PER_TASK", 11)
    recommendations_df = model.recommend()
    repartition_pattern = (
        r"hashpartitioning\(listener_id#\w+, track_id#\w+, 140\), REPARTITION_BY_NUM"
    )
    assert re.search(repartition_pattern, get_physical_plan(recommendations_df))
    assert collect_sorted(recommendations_df) == baseline and len(baseline) == 700
