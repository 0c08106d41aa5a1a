"""Audits of how plays are attributed to artists and genres.

Plays join to the artist dimension by name, using a track's alphabetically first artist truncated at the
first comma. These reports measure how many plays that rule misattributes, drops or double-counts.
"""

from pyspark.sql import DataFrame

from playmart.artists.by_name import count_artists_by_name
from playmart.functions import named
from playmart.functions.text import lead_artist
from playmart.functions.times import month_start
from playmart.operators.joins import lookup_join
from playmart.operators.plays import filter_dated_plays, filter_plays_with_artist

_GENRE_OUTCOME = """
    CASE
        WHEN artist_name IS NULL THEN 'no_artist'
        WHEN artist_count IS NULL THEN 'unmatched'
        WHEN with_genres_count = 0 THEN 'no_genre'
        WHEN with_genres_count = 1 THEN 'counted'
        ELSE 'multiplied'
    END"""


def find_lead_artist_mismatches(credited_plays: DataFrame) -> DataFrame:
    """Count plays whose lead artist differs from the first-credited one due to comma truncation or sort order."""
    return (
        credited_plays.selectExpr(
            "get(credits, 0).id AS artist_id",
            "get(credits, 0).name AS credited_name",
            "trim(substring_index(array_min(credits.name), ',', 1)) AS lead_artist",
        )
        .filter(
            "artist_id != '' AND credited_name != '' AND lead_artist != trim(credited_name)"
        )
        .withColumn("cut_name", lead_artist("credited_name"))
        .groupBy(
            "artist_id",
            "credited_name",
            "lead_artist",
            *named(reason="if(cut_name = lead_artist, 'comma', 'order')"),
        )
        .agg(*named(play_count="count(*)"))
    )


def summarize_genre_attribution(plays: DataFrame, artists: DataFrame) -> DataFrame:
    """Summarize by month how many plays the genre marts drop, count once or count multiple times."""
    monthly_counts = (
        filter_dated_plays(plays)
        .groupBy(month_start(), lead_artist().alias("artist_name"))
        .count()
    )
    return (
        monthly_counts.join(count_artists_by_name(artists), "artist_name", "left")
        .groupBy("month_start", *named(outcome=_GENRE_OUTCOME))
        .agg(*named(play_count="sum(count)"))
        .selectExpr(
            "*",
            "play_count / sum(play_count) OVER (PARTITION BY month_start) AS play_share",
        )
    )


def find_ambiguous_artist_names(artists: DataFrame, plays: DataFrame) -> DataFrame:
    """Return names shared by multiple artists, with counts of the affected plays and listeners."""
    ambiguous_names = count_artists_by_name(artists).filter("artist_count > 1")
    affected_plays = lookup_join(
        filter_plays_with_artist(plays),
        ambiguous_names,
        ["artist_name"],
        "left_semi",
        spread_by=["played_at"],
    )
    affected_counts = affected_plays.groupBy("artist_name").agg(
        *named(play_count="count(*)", listener_count="count(DISTINCT listener_id)")
    )
    return ambiguous_names.join(affected_counts, "artist_name", "left").fillna(0)
