"""Views of the artist dimension keyed by trimmed name, the only join key between plays and artists.

Names are not unique, so each view limits join fan-out without changing downstream results.
"""

from pyspark.sql import DataFrame

from playmart.functions import named
from playmart.functions.text import first_genre
from playmart.operators.ranking import top_k


def namesakes(artists: DataFrame, k: int) -> DataFrame:
    """Return the id and image of the first ``k`` artists per name, the most a top-``k`` result can include."""
    trimmed = artists.selectExpr(
        "trim(artist_name) AS artist_name", "artist_id", "image_url"
    )
    return top_k(trimmed, ["artist_name"], "artist_id", k).drop("rank")


def count_artists_by_main_genre(artists: DataFrame) -> DataFrame:
    """Return ``artist_count`` per name and main ``genre``, excluding artists with no genres."""
    return (
        artists.filter("size(genres) > 0")
        .groupBy(*named(artist_name="trim(artist_name)"), first_genre().alias("genre"))
        .agg(*named(artist_count="count(*)"))
    )


def count_artists_by_name(artists: DataFrame) -> DataFrame:
    """Count the artists per name, both in total and with at least one genre."""
    return artists.groupBy(*named(artist_name="trim(artist_name)")).agg(
        *named(artist_count="count(*)", with_genres_count="count_if(size(genres) > 0)")
    )
