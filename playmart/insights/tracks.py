"""Track name history and next-track transitions across all listeners."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions import named
from playmart.functions.times import time_bucket
from playmart.operators.joins import lookup_join
from playmart.operators.ranking import top_k
from playmart.operators.sequences import (
    SESSION_GAP,
    count_transitions,
    deduplicate_by_timestamp,
)
from playmart.session import materialize


def build_name_history(plays: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per consecutive run of a track's name, in ingestion order.

    Most tracks only ever have one name and need just an aggregation. Only renamed tracks are sorted.
    """
    name_records = plays.select("track_id", "track_name", "ingested_at").dropna()
    tracks = materialize(
        name_records.groupBy("track_id", "track_name")
        .agg(*named(first_at="min(ingested_at)"))
        .groupBy("track_id")
        .agg(
            *named(
                names="count(*)",
                track_name="min(track_name)",
                valid_from="min(first_at)",
            )
        ),
        "track-names",
    )
    unchanged_tracks = tracks.filter("names = 1").selectExpr(
        "* EXCEPT (names)", "1 AS version", "NULL AS valid_to"
    )
    renamed_tracks = tracks.filter("names > 1").select("track_id")
    renamed_records = lookup_join(
        name_records,
        renamed_tracks,
        ["track_id"],
        "left_semi",
        spread_by=["ingested_at"],
    )
    return _compute_name_versions(renamed_records).unionByName(unchanged_tracks)


def _compute_name_versions(name_records: DataFrame) -> DataFrame:
    """Compute each track's name versions, using the minimum name when several share a timestamp.

    A popular track has too many ingestion timestamps to sort in one task. Runs are detected within each
    hour, then an hourly summary determines which continue an earlier run and how to number the rest.
    """
    hour_window = "OVER (PARTITION BY track_id, hour ORDER BY valid_from)"
    runs = (
        name_records.groupBy("track_id", *named(valid_from="ingested_at"))
        .agg(*named(track_name="min(track_name)"))
        .withColumn("hour", time_bucket("valid_from", timedelta(hours=1)))
        .selectExpr("*", f"lag(track_name) {hour_window} AS name_before")
        .filter("NOT track_name <=> name_before")
        .selectExpr(
            "*",
            f"row_number() {hour_window} AS run",
            f"lead(valid_from) {hour_window} AS run_end",
        )
    )
    return (
        runs.join(_find_version_start_hours(runs), ["track_id", "hour"])
        .filter("run > continued")
        .selectExpr(
            "track_id",
            "int(version_offset + run) AS version",
            "track_name",
            "valid_from",
            "coalesce(run_end, next_start) AS valid_to",
        )
    )


def _find_version_start_hours(runs: DataFrame) -> DataFrame:
    """Return the hours in which a new version of a track's name starts.

    ``continued`` is 1 if the hour's first run continues an earlier version. Adding ``version_offset``
    to a run number gives its version, and ``next_start`` is the end of the hour's last version.
    """
    track_window = "PARTITION BY track_id ORDER BY hour"
    return (
        runs.groupBy("track_id", "hour")
        .agg(
            *named(
                runs="count(*)",
                first_name="min_by(track_name, run)",
                last_name="max_by(track_name, run)",
                first_run_start="min(valid_from)",
                second_run_start="min(run_end)",
            )
        )
        .selectExpr(
            "*",
            f"int(first_name <=> lag(last_name) OVER ({track_window})) AS continued",
        )
        .filter("runs > continued")
        .selectExpr(
            "track_id",
            "hour",
            "continued",
            f"sum(runs - continued) OVER ({track_window}) - runs AS version_offset",
            f"lead(if(continued = 1, second_run_start, first_run_start)) OVER ({track_window}) AS next_start",
        )
    )


def track_transitions(plays: DataFrame) -> DataFrame:
    """Count how often track ``dst`` directly follows track ``src`` in a session, as ``weight``."""
    return count_transitions(
        deduplicate_by_timestamp(plays, F.col("track_id")), SESSION_GAP
    )


def top_next_tracks(plays: DataFrame, k: int = 5) -> DataFrame:
    """Return each track's ``k`` most frequent next tracks and their share of its outgoing transitions."""
    transitions = track_transitions(plays)
    outgoing_totals = transitions.groupBy("src").agg(*named(total="sum(weight)"))
    return (
        top_k(transitions, ["src"], "weight DESC, dst", k)
        .join(outgoing_totals, "src")
        .selectExpr(
            "src AS track_id",
            "rank",
            "dst AS next_track_id",
            "weight AS transition_count",
            "weight / total AS transition_share",
        )
    )
