"""Flatten artist catalog responses."""

from pyspark.sql import DataFrame

from playmart import schemas
from playmart.functions import named
from playmart.functions.fields import get_artist_image_url, parse_integer
from playmart.operators.payloads import parse_payloads
from playmart.operators.ranking import keep_first

# Artist attribute columns extracted from each document.
ATTRIBUTES = ["artist_name", "image_url", "profile_url", "genres", "popularity"]

# Sort order for deduplication: the first document per artist is kept.
_LATEST_FIRST = "fetched_at DESC, lookup_id DESC, doc_position DESC"


def parse_documents(lookups: DataFrame) -> DataFrame:
    """Return one typed row per document that has an id, skipping failed requests and null documents."""
    return (
        parse_payloads(lookups, schemas.CATALOG_PAYLOAD_SCHEMA)
        .selectExpr(
            "lookup_id", "fetched_at", "posexplode(body.artists) AS (i, document)"
        )
        .filter("document.id != ''")
        .select(
            "lookup_id",
            *named(doc_position="i + 1"),
            "fetched_at",
            *named(artist_id="document.id", artist_name="document.name"),
            get_artist_image_url("document.images").alias("image_url"),
            *named(
                profile_url="document.external_urls.web",
                genres="coalesce(document.genres, array())",
            ),
            parse_integer("document.popularity").alias("popularity"),
        )
    )


def get_latest_documents(lookups: DataFrame) -> DataFrame:
    """Return each artist's attributes from their latest document with a non-null name."""
    return deduplicate_documents(parse_documents(lookups)).select(
        "artist_id", *ATTRIBUTES
    )


def deduplicate_documents(documents: DataFrame) -> DataFrame:
    """Keep the latest parsed document with a non-null name for each artist."""
    return keep_first(
        documents.filter("artist_name IS NOT NULL"), ["artist_id"], _LATEST_FIRST
    )
