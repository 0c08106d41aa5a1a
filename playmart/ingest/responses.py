"""Append landed poll responses to the raw snapshot log."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart import schemas
from playmart.functions.times import timestamp_literal, time_bucket
from playmart.operators.payloads import parse_payloads
from playmart.operators.ranking import keep_first, number_rows
from playmart.session import cached, materialize
from playmart.sources.stored_table import StoredTable
from playmart.sources.warehouse import Warehouse

# Duplicate responses share collected_at, so adding it to the key only prunes the months scanned.
RESPONSE_KEY = ["response_id", "collected_at"]

_MAX_ID = 2**63 - 1
_ID_BLOCK_BITS = 40


def get_unprocessed_responses(
    warehouse: Warehouse, responses: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the unprocessed responses and their keys, identified without reading payloads."""
    landed_keys = responses.select(*RESPONSE_KEY)
    new_keys = materialize(
        warehouse.handled_responses.without_stored(
            landed_keys, RESPONSE_KEY
        ).distinct(),
        "responses",
    )
    if not warehouse.handled_responses.exists():
        return responses, new_keys
    # Distinct hours are bounded by the date range. Filtering on them keeps old payloads out of the join.
    hour = F.coalesce(time_bucket("collected_at", timedelta(hours=1)), F.lit(-1))
    candidates = responses.filter(
        hour.isin([bucket for (bucket,) in new_keys.select(hour).distinct().collect()])
    )
    return candidates.join(new_keys, "response_id", "left_semi"), new_keys


def classify_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate responses and add ``item_count`` and the quarantine ``reason``, if any."""
    classified = parse_payloads(
        responses, schemas.history_payload_schema(schemas.ITEM_TIME_SCHEMA)
    ).selectExpr(
        "* EXCEPT (parseable, body)",
        "coalesce(array_size(body.items), 0) AS item_count",
        "CASE WHEN payload IS NULL THEN 'null_payload' WHEN NOT parseable THEN 'bad_json' END AS reason",
    )
    # Rows that share a response_id are duplicates, so it does not matter which one is kept.
    return keep_first(classified, ["response_id"], "collected_at")


def quarantine_responses(warehouse: Warehouse, classified: DataFrame) -> None:
    """Quarantine the unparseable responses from :func:`classify_responses`, skipping those already stored."""
    warehouse.rejected_responses.append_missing(
        classified.filter("reason IS NOT NULL"), RESPONSE_KEY
    )


def log_responses(warehouse: Warehouse, responses: DataFrame, now: datetime) -> None:
    """Append responses that contain items to the snapshot log and quarantine unparseable ones.

    Payloads are stored verbatim. New snapshots get sequential ids after the highest stored id,
    in ``response_id`` order. Responses already in the log are skipped, so reruns and restarts
    are idempotent.
    """
    snapshot_log = warehouse.snapshots
    with cached(classify_responses(responses)) as classified:
        quarantine_responses(warehouse, classified)
        new_responses = snapshot_log.without_stored(
            classified.filter("item_count > 0"), RESPONSE_KEY
        )
        numbered = number_rows(new_responses, ["response_id"], "position")

    count = numbered.count()
    last_id, limit = _find_free_id_range(snapshot_log, count)
    snapshots = numbered.withColumns(
        {
            "snapshot_id": F.col("position") + last_id,
            "logged_at": timestamp_literal(now),
        }
    )
    snapshot_log.append(snapshots, last_id=last_id + count, limit=limit)


def _find_free_id_range(snapshot_log: StoredTable, count: int) -> tuple[int, int]:
    """Return the exclusive start and inclusive end of a range of at least ``count`` unused ids.

    Each append saves the remaining range in the table metadata, so only an externally written log is scanned.
    If the range has too few ids left, an unused block adjacent to a used one is allocated.
    """
    metadata = snapshot_log.notes() or {
        "last_id": snapshot_log.read().agg(F.max("snapshot_id")).first()[0] or 0,
        "limit": _MAX_ID,
    }
    if metadata["last_id"] + count <= metadata["limit"]:
        return metadata["last_id"], metadata["limit"]
    used_blocks = (
        snapshot_log.read()
        .select(F.shiftright("snapshot_id", _ID_BLOCK_BITS).alias("block"))
        .distinct()
    )
    free_blocks = used_blocks.selectExpr(
        "explode(array(block - 1, block + 1)) AS block"
    ).subtract(used_blocks)
    block = (
        free_blocks.filter(F.col("block") <= _MAX_ID >> _ID_BLOCK_BITS)
        .agg(F.max("block"))
        .first()[0]
    )
    return block << _ID_BLOCK_BITS, ((block + 1) << _ID_BLOCK_BITS) - 1
