"""Link plays to artist ids.

The marts join to the dimension on the lead artist's name, which misses renamed artists, truncates names at commas
and fans out on duplicate names. This module uses the artist id credited for the track in the snapshot log. It falls
back to name matching only when there is no such id, and leaves ambiguous matches unresolved.
"""

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart import schemas
from playmart.functions import named
from playmart.ingest.items import explode_items
from playmart.operators.joins import SMALL_SALT_COUNT, lookup_join
from playmart.operators.ranking import keep_first
from playmart.session import materialize


def link_plays(plays: DataFrame, snapshots: DataFrame, artists: DataFrame) -> DataFrame:
    """Return every row of ``plays`` with its ``artist_id`` and the match method.

    ``linked_by`` is ``credit`` if the log credits the track to an id, whether or not it is in the dimension.
    Otherwise artists are matched on the full ``artist_names``, falling back to the text before the first comma.
    A unique match gives ``name``. Multiple matches give ``ambiguous`` and no match gives ``none``, with a null id.

    Each distinct (track, artist names) pair is resolved once, so ``plays`` is joined only once.
    """
    # Nulls and empty strings never match an artist, so they can share a join key.
    join_keys = {
        "track": "coalesce(track_id, '')",
        "names": "coalesce(artist_names, '')",
    }
    play_cols = [*schemas.PLAY_KEY, "track_id", "artist_names"]
    keyed = plays.select(*play_cols, *named(**join_keys))
    links = materialize(
        _link_tracks(keyed.select(*join_keys).distinct(), snapshots, artists),
        "artist-links",
    )
    return lookup_join(keyed, links, join_keys, spread_by=schemas.PLAY_KEY).select(
        *play_cols, "artist_id", "linked_by"
    )


def get_latest_credits(snapshots: DataFrame) -> DataFrame:
    """Return the latest non-empty first-credited ``artist_id`` per ``track_id``, even from invalid items."""
    credits = explode_items(snapshots, schemas.ITEM_CREDITED_IDS_SCHEMA).selectExpr(
        "* EXCEPT (item)",
        "item.track.id AS track_id",
        "get(item.track.artists, 0).id AS artist_id",
    )
    credits_with_ids = credits.where("track_id != '' AND artist_id != ''")
    latest = keep_first(
        credits_with_ids,
        ["track_id"],
        "collected_at DESC, snapshot_id DESC, item_position",
    )
    return latest.select("track_id", "artist_id")


def normalize_name(name: Column) -> Column:
    """Normalize a name for matching: apply NFKC, lowercase, and trim spaces and tabs. Return null if empty."""

    # Spark has no built-in function for Unicode normalization.
    @F.pandas_udf("string")
    def normalize_nfkc(names: pd.Series) -> pd.Series:
        return names.map(
            lambda text: unicodedata.normalize("NFKC", text), na_action="ignore"
        )

    return F.nullif(F.btrim(F.lower(normalize_nfkc(name)), F.lit(" \t")), F.lit(""))


def _link_tracks(
    tracks: DataFrame, snapshots: DataFrame, artists: DataFrame
) -> DataFrame:
    def left_join(df: DataFrame, lookup: DataFrame) -> DataFrame:
        return lookup_join(
            df,
            lookup,
            lookup.columns[:1],
            "left",
            spread_by=tracks.columns,
            salts=SMALL_SALT_COUNT,
        )

    credit_links = get_latest_credits(snapshots).select(
        "track_id", _build_link_struct("artist_id", "'credit'")
    )
    credit_lookup = materialize(credit_links, "credits")
    name_lookup = materialize(_build_name_lookup(artists), "names")
    linked = left_join(tracks, credit_lookup.toDF("track", "by_credit")).withColumns(
        {
            "whole": normalize_name(F.col("names")),
            "lead": normalize_name(F.substring_index("names", ",", 1)),
        }
    )
    for key in ("whole", "lead"):
        linked = left_join(linked, name_lookup.toDF(key, f"by_{key}"))
    best_match = F.coalesce(
        "by_credit", "by_whole", "by_lead", _build_link_struct("string(NULL)", "'none'")
    )
    return linked.withColumn("link", best_match).select(*tracks.columns, "link.*")


def _build_name_lookup(artists: DataFrame) -> DataFrame:
    link = _build_link_struct(
        "if(count(*) = 1, min(artist_id), NULL)",
        "if(count(*) = 1, 'name', 'ambiguous')",
    )
    return (
        artists.withColumn("name", normalize_name(F.col("artist_name")))
        .groupBy("name")
        .agg(link)
    )


def _build_link_struct(artist_id: str, linked_by: str) -> Column:
    return F.struct(*named(artist_id=artist_id, linked_by=linked_by)).alias("link")
