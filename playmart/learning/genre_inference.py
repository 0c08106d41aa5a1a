"""Predict an artist's primary genre from the other artists their listeners play.

Each listener contributes weighted votes from their genre distribution, excluding the target artist.
This leave-one-out approach prevents label leakage, so the known genres can be used to evaluate the model.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions import named
from playmart.operators.joins import SMALL_SALT_COUNT, lookup_join
from playmart.operators.plays import liking, filter_plays_with_artist
from playmart.session import materialize

# A vote is weighted by the genre's share for the listener, times its ratio to their top genre raised to this power.
SHARPENING_EXPONENT = 3


def infer_genres(plays: DataFrame, artists: DataFrame) -> DataFrame:
    """Return ``known_genre``, ``predicted_genre`` and ``confidence`` for every artist named in ``plays``.

    Confidence is the predicted genre's share of the votes. An artist without votes falls back to the most
    common genre among the other artists, with confidence 0. Plays cannot distinguish artists with the same
    name, so votes are aggregated per name and exclude the genres of all artists with that name.
    """
    affinities = materialize(
        filter_plays_with_artist(plays)
        .groupBy("listener_id", "artist_name")
        .agg(liking()),
        "listens",
    )
    artist_genres = artists.selectExpr(
        "artist_id",
        "trim(artist_name) AS artist_name",
        "nullif(get(genres, 0), '') AS known_genre",
    )
    played_names = affinities.select("artist_name").distinct()
    played_artists = materialize(
        _join_on_artist_name(artist_genres, played_names, "left_semi", "artist_id"),
        "played-artists",
    )
    labels = played_artists.groupBy("artist_name").agg(*named(label="min(known_genre)"))
    predictions = _count_votes(
        _join_on_artist_name(affinities, labels, "left", "listener_id")
    )
    return _join_on_artist_name(
        played_artists, predictions, "left", "artist_id"
    ).select(
        "artist_id",
        "known_genre",
        F.coalesce("winner", _leave_one_out_top_genre(played_artists)).alias(
            "predicted_genre"
        ),
        *named(confidence="coalesce(confidence, 0D)"),
    )


def evaluate_genre_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of labelled artists (``known``) and the ``accuracy`` on them."""
    return predictions.filter("known_genre IS NOT NULL").agg(
        *named(known="count(*)", accuracy="avg(int(predicted_genre <=> known_genre))")
    )


def _join_on_artist_name(
    df: DataFrame, lookup: DataFrame, how: str, spread_by: str
) -> DataFrame:
    return lookup_join(
        df, lookup, ["artist_name"], how, spread_by=[spread_by], salts=SMALL_SALT_COUNT
    )


def _count_votes(labelled_affinities: DataFrame) -> DataFrame:
    """Compute the top genre (``winner``) and its ``confidence`` per artist name from listener affinities."""
    genre_affinities = labelled_affinities.groupBy(
        "listener_id", *named(genre="label")
    ).agg(
        *named(
            liking="sum(liking)",
            overall="sum(sum(liking)) OVER (PARTITION BY listener_id)",
        )
    )
    listener_profiles = (
        genre_affinities.filter("genre IS NOT NULL")
        .groupBy("listener_id", "overall")
        .agg(*named(mix="collect_list(struct(liking, genre))"))
    )
    leave_one_out_expr = "transform(mix, g -> struct(g.liking - if(g.genre = label, liking, 0) AS others, g.genre))"
    return (
        lookup_join(
            labelled_affinities,
            materialize(listener_profiles, "ballots"),
            ["listener_id"],
            spread_by=["artist_name"],
        )
        .withColumn("mix", F.expr(leave_one_out_expr))
        .withColumn("favourite", F.array_max("mix.others"))
        .selectExpr("artist_name", "liking", "overall", "favourite", "inline(mix)")
        .filter("others > 0")
        .groupBy("artist_name", "genre")
        .agg(
            *named(
                votes=f"sum(ceil(1000D * liking * others / overall * pow(others / favourite, {SHARPENING_EXPONENT})))"
            )
        )
        .groupBy("artist_name")
        .agg(
            *named(
                winner="min(struct(-votes, genre)).genre",
                confidence="max(votes) / sum(votes)",
            )
        )
    )


def _leave_one_out_top_genre(played_artists: DataFrame) -> Column:
    """Return a column with the most common known genre, excluding the current row's artist."""
    genre_counts = (
        played_artists.filter("known_genre IS NOT NULL").groupBy("known_genre").count()
    )
    top_two = genre_counts.orderBy(F.desc("count"), "known_genre").limit(2).collect()
    candidates = []
    for genre, count in top_two:
        other_count = count - F.col("known_genre").eqNullSafe(genre).cast("int")
        candidates.append(
            F.when(
                other_count > 0,
                F.struct((-other_count).alias("rarity"), F.lit(genre).alias("genre")),
            )
        )
    return F.array_min(F.array(*candidates))["genre"] if candidates else F.lit(None)
