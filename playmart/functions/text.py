"""Column expressions for artist names, genres and display text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def join_artist_names(credits: str, collation: str | None = None) -> Column:
    """Sort the non-null names in ``credits`` and join them with ``", "``. Return null if the result is empty.

    Names sort by code point unless a ``collation`` such as ``UNICODE`` is given.
    """
    sorted_names = f"sort_array({credits}.name)"
    if collation:
        collated = f"cast({credits}.name AS ARRAY<STRING COLLATE {collation}>)"
        sorted_names = f"cast(sort_array({collated}) AS ARRAY<STRING>)"
    return F.expr(f"nullif(array_join({sorted_names}, ', '), '')")


def lead_artist(artist_names: str = "artist_names") -> Column:
    """Return the artist the marts attribute a play to: the trimmed text before the first comma.

    The stored list is sorted, so this is the alphabetically first artist rather than the first
    credited one. The result can be empty, and is null for a play with no artists.
    """
    return F.expr(f"trim(substring_index(nullif({artist_names}, ''), ',', 1))")


def first_genre(genres: str = "genres") -> Column:
    """Return an artist's main (first) genre, or null if the array is null or empty."""
    return F.expr(f"get({genres}, 0)")


def default_if_empty(text: str, fallback: str) -> Column:
    """Return ``text``, or ``fallback`` if ``text`` is null or empty."""
    return F.coalesce(F.expr(f"nullif({text}, '')"), F.lit(fallback))


def format_genre(genre: str) -> Column:
    """Format a genre for display: uppercase the first letter of each word and leave the rest unchanged."""
    words = F.array_remove(F.split(default_if_empty(genre, "Unknown"), " "), "")
    capitalized = F.transform(
        words, lambda word: F.overlay(word, F.upper(word.substr(1, 1)), 1, 1)
    )
    return F.array_join(capitalized, " ")
