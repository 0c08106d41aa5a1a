"""Time scopes for the marts: calendar periods and rolling windows.

Both aggregate plays per listener, scope and entity into the same three measures, ``play_count``,
``total_duration_ms`` and ``last_played_at``, so each leaderboard needs only one implementation.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions import named
from playmart.operators.joins import lookup_join
from playmart.operators.plays import latest_play, play_measures
from playmart.session import materialize

# Label date format for each period type.
PERIOD_LABELS = {"month": "yyyy-MM", "year": "yyyy"}
PERIOD_TYPES = tuple(PERIOD_LABELS)

# Rolling windows with their length in days, narrowest first; the last one is unbounded.
ALL_TIME = "all_time"
WINDOW_DAYS = {"7d": 7, "30d": 30, "90d": 90, "180d": 180, "365d": 365, ALL_TIME: None}
WINDOW_KEYS = tuple(WINDOW_DAYS)


@dataclass(frozen=True)
class CalendarScope:
    """UTC calendar months and years. Plays with a null timestamp form a period with a null start.

    ``count`` is the SQL aggregate that counts plays. Override it for pre-aggregated input.
    """

    period_types: Sequence[str] = PERIOD_TYPES
    count: str = "count(*)"
    keys: ClassVar[tuple[str, ...]] = ("period_type", "period_start")

    def __post_init__(self) -> None:
        if not self.period_types or not set(self.period_types) <= set(PERIOD_TYPES):
            raise ValueError(
                f"Period types must be among {PERIOD_TYPES}: {self.period_types!r}"
            )

    def label(self) -> Column:
        cases = " ".join(
            f"WHEN '{period_type}' THEN date_format(to_date(period_start), '{pattern}')"
            for period_type, pattern in PERIOD_LABELS.items()
        )
        return F.expr(f"CASE period_type {cases} END AS period_label")

    def assign(self, df: DataFrame, time_column: str = "played_at") -> DataFrame:
        """Emit each row once per period type, with the period that contains ``time_column``."""
        periods = ", ".join(
            f"'{period_type}', cast(trunc(to_date({time_column}), '{period_type}') AS TIMESTAMP_NTZ)"
            for period_type in self.period_types
        )
        return df.selectExpr(
            "*",
            f"stack({len(self.period_types)}, {periods}) AS (period_type, period_start)",
        )

    def totals(self, plays: DataFrame, entity_columns: Sequence[str]) -> DataFrame:
        """Aggregate plays per listener, period and entity, in one scan and one shuffle for all grains."""
        measures = play_measures(self.count)
        return (
            self.assign(plays)
            .groupBy("listener_id", *self.keys, *entity_columns)
            .agg(*measures)
        )


@dataclass(frozen=True)
class RollingScope:
    """Rolling windows that end at each listener's latest play (the anchor), with an inclusive start.

    Windows do not depend on the current time. Anchors are computed from the input plays unless ``anchors``
    supplies them by ``listener_id``. Plays with a null timestamp belong to ``all_time`` only.
    """

    window_keys: Sequence[str] = WINDOW_KEYS
    anchors: DataFrame | None = None
    keys: ClassVar[tuple[str, ...]] = ("window_key",)

    def __post_init__(self) -> None:
        if not self.window_keys or not set(self.window_keys) <= set(WINDOW_KEYS):
            raise ValueError(
                f"Window keys must be among {WINDOW_KEYS}: {self.window_keys!r}"
            )

    def label(self) -> Column:
        cases = " ".join(
            f"WHEN '{key}' THEN 'Past {days} days'"
            for key, days in WINDOW_DAYS.items()
            if days
        )
        return F.expr(f"CASE window_key {cases} ELSE 'All time' END AS window_label")

    def with_age(self, plays: DataFrame) -> DataFrame:
        """Add ``age``, the interval from a play to its anchor; drop timestamped plays outside all windows."""
        if self.anchors is None and set(self.window_keys) == {ALL_TIME}:
            return plays.selectExpr("*", "cast(NULL AS INTERVAL DAY TO SECOND) AS age")
        return (
            self._with_anchor(plays)
            .selectExpr("* EXCEPT (anchor)", "anchor - played_at AS age")
            .filter(
                " OR ".join(
                    [*map(_in_window_sql, self.window_keys), "played_at IS NULL"]
                )
            )
        )

    def _with_anchor(self, plays: DataFrame) -> DataFrame:
        anchors = self.anchors
        if anchors is None:
            anchors = plays.groupBy("listener_id").agg(*named(anchor="max(played_at)"))
        return lookup_join(plays, anchors, ["listener_id"], spread_by=["played_at"])

    def narrowest(self) -> Column:
        """Return the index of the narrowest window that contains a row's ``age``. Never null."""
        cases = " ".join(
            f"WHEN {_in_window_sql(key)} THEN {i}" for i, key in enumerate(WINDOW_KEYS)
        )
        return F.expr(f"CASE {cases} END")

    def assign(self, df: DataFrame) -> DataFrame:
        """Emit each row once per window that contains its ``age``."""
        windows = ", ".join(
            f"'{key}', {_in_window_sql(key)}" for key in self.window_keys
        )
        stack_sql = (
            f"stack({len(self.window_keys)}, {windows}) AS (window_key, _inside)"
        )
        return df.selectExpr("*", stack_sql).filter("_inside").drop("_inside")

    def totals(
        self,
        plays: DataFrame,
        entity_columns: Sequence[str],
        detail_columns: Sequence[str] = (),
    ) -> DataFrame:
        """Aggregate plays per listener, window and entity.

        Windows are aggregated as separate columns and unpivoted after the shuffle, so no play is replicated.
        All windows end at the anchor, so an entity's last play is the same in each.

        The same pass takes ``detail_columns`` from the listener's latest play with the same value in the first
        entity column. That play has a null timestamp or is in every window that contains any matching play.
        """
        measures = {"last_played_at": "max(played_at)"}
        for key in self.window_keys:
            measures[f"plays_{key}"] = f"count_if({_in_window_sql(key)})"
            measures[f"ms_{key}"] = f"sum(if({_in_window_sql(key)}, duration_ms, NULL))"
        windows = ", ".join(
            f"'{key}', plays_{key}, ms_{key}" for key in self.window_keys
        )
        by_entity = self.with_age(plays).groupBy("listener_id", *entity_columns)
        if detail_columns:
            latest_sql = (
                f"min(latest) OVER (PARTITION BY listener_id, {entity_columns[0]})"
            )
            totals = by_entity.agg(
                *named(**measures), latest_play(detail_columns)
            ).withColumn("latest", F.expr(latest_sql))
        else:
            totals = by_entity.agg(*named(**measures))
        return totals.selectExpr(
            "listener_id",
            *entity_columns,
            *(f"latest.{name}" for name in detail_columns),
            f"stack({len(self.window_keys)}, {windows}) AS (window_key, play_count, total_duration_ms)",
            "last_played_at",
        ).filter("play_count > 0")


@dataclass(frozen=True)
class BucketedRollingScope(RollingScope):
    """Rolling windows for plays bucketed by listener. Anchors use a window function instead of a join."""

    def _with_anchor(self, plays: DataFrame) -> DataFrame:
        return plays.selectExpr(
            "*", "max(played_at) OVER (PARTITION BY listener_id) AS anchor"
        )


Scope = CalendarScope | RollingScope


def anchored_scopes(
    plays: DataFrame, window_keys: Sequence[str] = WINDOW_KEYS
) -> list[RollingScope]:
    """Return rolling scopes for all plays, plays with a track and plays with an artist, anchored in one pass.

    The anchors are materialized so that their size is known and they are broadcast whenever they fit.
    """
    anchor_filters = {
        "of_all": "true",
        "of_tracks": "track_id IS NOT NULL",
        "of_artists": "artist_names != ''",
    }
    anchor_exprs = {
        name: f"max(played_at) FILTER (WHERE {condition})"
        for name, condition in anchor_filters.items()
    }
    anchors = materialize(
        plays.groupBy("listener_id").agg(*named(**anchor_exprs)), "anchors"
    )
    return [
        RollingScope(
            window_keys, anchors.selectExpr("listener_id", f"{name} AS anchor")
        )
        for name in anchor_filters
    ]


def _in_window_sql(window_key: str) -> str:
    days = WINDOW_DAYS[window_key]
    return "true" if days is None else f"age <= INTERVAL {days} DAYS"
