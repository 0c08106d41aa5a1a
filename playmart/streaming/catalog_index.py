"""An artist catalog that indexes landed lookup responses incrementally, parsing each file only once."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from playmart.artists.documents import (
    ATTRIBUTES,
    deduplicate_documents,
    parse_documents,
)
from playmart.sources.inputs import stream_files
from playmart.sources.stored_table import StoredTable
from playmart.sources.warehouse import Warehouse
from playmart.streaming.runner import drain

_TABLE_NAME = "artist_documents"
_DOCUMENT_SCHEMA = """
    lookup_id BIGINT, doc_position INT, fetched_at TIMESTAMP_NTZ, artist_id STRING, artist_name STRING,
    image_url STRING, profile_url STRING, genres ARRAY<STRING>, popularity INT"""


@dataclass(frozen=True)
class IndexedCatalog:
    """A catalog that streams lookup responses from ``path`` into a table of the latest document per artist."""

    warehouse: Warehouse
    path: str
    file_format: str = "parquet"

    def look_up(self, ids: DataFrame) -> DataFrame:
        lookup_stream = stream_files(
            self.warehouse.spark, self.path, "artist_lookups", self.file_format
        )
        drain(lookup_stream, self.warehouse, _TABLE_NAME, _upsert_documents)
        documents = _documents_table(self.warehouse.in_session(ids.sparkSession)).read()
        return documents.join(ids, "artist_id", "left_semi").select(
            "artist_id", *ATTRIBUTES
        )


def _documents_table(warehouse: Warehouse) -> StoredTable:
    return warehouse.table(_TABLE_NAME, _DOCUMENT_SCHEMA)


def _upsert_documents(warehouse: Warehouse, lookups: DataFrame, _batch_id: int) -> None:
    table = _documents_table(warehouse)
    table.overwrite(
        deduplicate_documents(table.read().unionByName(parse_documents(lookups)))
    )
