"""Resolve artist ids against landed catalog responses or a caller-provided service."""

import json
import logging
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame

from playmart.artists.documents import get_latest_documents
from playmart.functions import named
from playmart.functions.times import EPOCH
from playmart.operators.ranking import number_rows
from playmart.session import materialize
from playmart.sources.inputs import read_files, table_path

logger = logging.getLogger(__name__)

# Maximum number of ids the catalog accepts per request.
IDS_PER_REQUEST = 50


class Catalog(Protocol):
    def look_up(self, ids: DataFrame) -> DataFrame:
        """Return ``artist_id`` and attributes for each of the distinct ``ids`` found in the catalog."""


@dataclass(frozen=True)
class LandedCatalog:
    """A catalog backed by previously fetched responses landed as files at ``path``.

    Files are listed on each lookup, so new responses are picked up and a missing directory fails only that lookup.
    """

    path: str
    file_format: str = "parquet"

    def look_up(self, ids: DataFrame) -> DataFrame:
        return _get_documents_for_ids(
            read_files(ids.sparkSession, self.path, "artist_lookups", self.file_format),
            ids,
        )


@dataclass(frozen=True)
class ServiceCatalog:
    """A catalog backed by a live service, called from at most ``concurrency`` tasks at a time.

    ``fetch`` takes up to 50 ids and returns their documents as dicts, with None for unknown ids. A
    request that raises is logged and leaves its ids unresolved. Responses are materialized before
    use, so downstream steps never call the service again; only a retried task repeats its calls.
    """

    fetch: Callable[[list[str]], Iterable[dict | None]]
    concurrency: int = 8

    def look_up(self, ids: DataFrame) -> DataFrame:
        fetch = self.fetch

        def fetch_payload(artist_ids: Iterable[str]) -> str | None:
            try:
                return json.dumps({"artists": list(fetch(list(artist_ids)))})
            except Exception:
                logger.warning(
                    "A catalog request failed; its ids stay unresolved.", exc_info=True
                )
                return None

        def send_requests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield pd.DataFrame(
                    {
                        "lookup_id": batch.request_id,
                        "payload": batch.ids.map(fetch_payload),
                    }
                )

        requests = ids if "request_id" in ids.columns else plan_requests(ids)
        responses = (
            requests.repartition(self.concurrency, "request_id")
            .groupBy("request_id")
            .agg(*named(ids="sort_array(collect_list(artist_id))"))
            .mapInPandas(send_requests, "lookup_id BIGINT, payload STRING")
            .selectExpr("*", f"{EPOCH} AS fetched_at")
        )
        return _get_documents_for_ids(
            materialize(responses, "catalog-answers"), requests
        )


def get_landed_catalog(data_dir: str) -> LandedCatalog:
    """Return a catalog backed by the ``artist_lookups`` table in ``data_dir``."""
    return LandedCatalog(table_path(data_dir, "artist_lookups"))


def plan_requests(ids: DataFrame) -> DataFrame:
    """Batch the distinct ``ids`` by assigning each a ``request_id``. Only the last batch may be partial."""
    numbered = number_rows(ids.select("artist_id"), ["artist_id"], "position")
    return numbered.selectExpr(
        "artist_id", f"(position - 1) DIV {IDS_PER_REQUEST} + 1 AS request_id"
    )


def resolve_artist_ids(ids: DataFrame, catalog: Catalog) -> DataFrame:
    """Look up each id and return its ``request_id``, a ``resolved`` flag and the artist name, if found."""
    requests = plan_requests(ids)
    return requests.join(catalog.look_up(requests), "artist_id", "left").selectExpr(
        "artist_id", "request_id", "artist_name IS NOT NULL AS resolved", "artist_name"
    )


def _get_documents_for_ids(lookups: DataFrame, ids: DataFrame) -> DataFrame:
    return get_latest_documents(lookups).join(ids, "artist_id", "left_semi")
