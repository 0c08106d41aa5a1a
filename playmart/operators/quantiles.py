"""Exact percentiles of groups that are too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from playmart.functions import named
from playmart.operators.joins import lookup_join
from playmart.session import materialize

# Each radix pass resolves the bits of a value above one of these offsets.
_DIGIT_SHIFTS = (42, 21, 0)


def count_leading_digits(
    df: DataFrame, group_col: str, value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Count rows per group and leading radix digit, computing any ``extra_aggs`` in the same scan."""
    digit = named(digit=f"shiftright({value_col}, {_DIGIT_SHIFTS[0]})")
    return df.groupBy(group_col, *digit).agg(*named(count="count(*)"), *extra_aggs)


def exact_percentiles(
    df: DataFrame,
    group_col: str,
    value_col: str,
    percents: Sequence[int],
    leading_counts: DataFrame | None = None,
) -> DataFrame:
    """Return the value at ascending rank ``ceil(percent * n / 100)`` for each group and ``percent``.

    ``group_col`` and the integer ``value_col`` must not contain nulls. Uses radix selection: each pass
    counts the remaining candidates by their next 21 bits and keeps the digit that contains the target
    rank. Input rows are counted, never sorted, and a task sorts at most 2**22 counts per group.

    Pass ``leading_counts`` to reuse an existing result of :func:`count_leading_digits`.
    """
    targets, prev_shift = None, None
    for shift in _DIGIT_SHIFTS:
        if targets is None:
            counts = (
                (
                    count_leading_digits(df, group_col, value_col)
                    if leading_counts is None
                    else leading_counts
                )
                .selectExpr("*", f"sum(count) OVER (PARTITION BY {group_col}) AS n")
                .selectExpr(
                    "*", f"explode(array({', '.join(map(str, percents))})) AS percent"
                )
                .selectExpr("*", "greatest((percent * n + 99) DIV 100, 1) AS place")
            )
        else:
            prefixed = df.selectExpr(
                group_col, value_col, f"shiftright({value_col}, {prev_shift}) AS prefix"
            )
            candidates = lookup_join(
                prefixed,
                materialize(targets, "percentile-digits"),
                [group_col, "prefix"],
                spread_by=[value_col],
            )
            digit = named(digit=f"shiftright({value_col}, {shift})")
            counts = candidates.groupBy(group_col, "percent", "place", *digit).count()

        preceding_count = f"sum(count) OVER (PARTITION BY {group_col}, percent ORDER BY digit) - count"
        targets = (
            counts.selectExpr(
                group_col,
                "percent",
                "digit AS prefix",
                "count",
                f"place - ({preceding_count}) AS place",
            )
            .filter("place BETWEEN 1 AND count")
            .drop("count")
        )
        prev_shift = shift
    return targets.selectExpr(group_col, "percent", f"prefix AS {value_col}")
