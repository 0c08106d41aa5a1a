"""Profile the field paths and JSON types in the raw payloads to detect schema drift."""

import json
import sys
from collections import Counter
from collections.abc import Iterator
from json.scanner import py_make_scanner

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from playmart.functions import named
from playmart.operators.sizing import repartition_if_small

# Pickle this module's helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}

_PARTIAL_PROFILE_SCHEMA = """
    path STRING, json_type STRING, value_count BIGINT, snapshot_count BIGINT,
    first_collected_at TIMESTAMP_NTZ, last_collected_at TIMESTAMP_NTZ"""


def profile_fields(snapshots: DataFrame) -> DataFrame:
    """Return value and snapshot counts and first/last seen times per path (e.g. ``items[].track.id``) and type.

    No built-in function traverses JSON of arbitrary depth, so that step runs in Python. Each Arrow batch
    is pre-aggregated to one row per path and type before it is returned to Spark.
    """
    return (
        repartition_if_small(snapshots.select("collected_at", "payload"))
        .mapInArrow(_profile_batches, _PARTIAL_PROFILE_SCHEMA)
        .groupBy("path", "json_type")
        .agg(
            *named(
                value_count="sum(value_count)",
                snapshot_count="sum(snapshot_count)",
                first_collected_at="min(first_collected_at)",
                last_collected_at="max(last_collected_at)",
            )
        )
    )


def count_fields(payload: str | None) -> Counter[tuple[str, str]]:
    """Count a payload's values by path and JSON type. The result is empty unless it is a valid JSON object."""
    try:
        root = _decode_json(payload or "")
    except ValueError:
        return Counter()
    counts = Counter()
    stack = list(root.items()) if isinstance(root, dict) else []
    while stack:
        path, value = stack.pop()
        json_type = _JSON_TYPES[type(value)]
        counts[path, json_type] += 1
        if json_type == "object":
            stack += [(f"{path}.{key}", child) for key, child in value.items()]
        elif json_type == "array":
            stack += [(f"{path}[]", child) for child in value]
    return counts


def _decode_json(payload: str) -> object:
    decoder = json.JSONDecoder(parse_int=float, parse_constant=_reject_json_constant)
    try:
        return decoder.decode(payload)
    except RecursionError:
        # The C scanner has a fixed depth limit. Fall back to the pure-Python one, which honors the recursion limit.
        decoder.scan_once, original_limit = (
            py_make_scanner(decoder),
            sys.getrecursionlimit(),
        )
        sys.setrecursionlimit(original_limit + 2 * len(payload))
        try:
            return decoder.decode(payload)
        finally:
            sys.setrecursionlimit(original_limit)


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    column_names = [field.split()[0] for field in _PARTIAL_PROFILE_SCHEMA.split(",")]
    for batch in batches:
        profile = {}
        for ts, payload in zip(
            batch["collected_at"].to_pylist(), batch["payload"], strict=True
        ):
            for field, count in count_fields(payload.as_py()).items():
                value_count, snapshot_count, first_seen, last_seen = profile.get(
                    field, (0, 0, ts, ts)
                )
                profile[field] = (
                    value_count + count,
                    snapshot_count + 1,
                    min(first_seen, ts),
                    max(last_seen, ts),
                )
        # A JSON escape can put an unpaired surrogate in a key, which cannot be encoded as UTF-8.
        rows = [
            (path.encode(errors="replace").decode(), json_type, *stats)
            for (path, json_type), stats in profile.items()
        ]
        if rows:
            yield pa.record_batch(
                [pa.array(column) for column in zip(*rows, strict=True)],
                names=column_names,
            )
