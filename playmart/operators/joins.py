"""Equi-joins between a large table with hot keys and a lookup table with few rows per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions import get_unique_column_name
from playmart.operators.sizing import fits_broadcast

# A salted join replicates the lookup once per salt. Use the smaller count for lookups that are not much
# smaller than the other side of the join, such as those with a row per track or per graph node.
DEFAULT_SALT_COUNT = 16
SMALL_SALT_COUNT = 4

# Maximum Bloom filter size in 64-bit words. One million keys give a 1.5% false positive rate.
_SIEVE_WORDS = 2**20


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    salts: int = DEFAULT_SALT_COUNT,
) -> DataFrame:
    """Join ``df`` to ``lookup``, using a broadcast join if the lookup is small and a salted join otherwise.

    The salt is a hash of the ``spread_by`` columns, so it is deterministic across task retries, and it
    spreads every key over ``salts`` tasks. It also gives both sides a shuffle that no other operator
    depends on. Adaptive query execution (AQE) can split only such a shuffle, and does so for partitions
    that are still skewed, for example by many duplicate rows. A plain join to a per-key aggregate would
    reuse the aggregate's shuffle and leave a hot key in one task.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(on), how)
    # Stateful streams have no AQE, so add the partition ID to the salt to spread duplicate rows.
    extra_salt_columns = [F.spark_partition_id()] if df.isStreaming else []
    salt_column = get_unique_column_name(df, "_salt")
    salted = df.withColumn(
        salt_column, F.pmod(F.xxhash64(*spread_by, *extra_salt_columns), F.lit(salts))
    )
    replicated_lookup = lookup.withColumn(
        salt_column, F.expr(f"explode(sequence(0L, {salts - 1}L))")
    )
    return salted.join(replicated_lookup, [*on, salt_column], how).drop(salt_column)


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``keys`` and rows that definitely do not.

    Each key sets one bit in a broadcast Bloom filter of bounded size, so more keys only raise the
    false positive rate. The columns of ``keys`` must have the same types in ``df``.
    """
    word_column = get_unique_column_name(df, "_word")
    bits_column = get_unique_column_name(df, "_bits")
    key_hash = F.xxhash64(*keys.columns)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(_SIEVE_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bloom_filter = keys.groupBy(word_index.alias(word_column)).agg(
        F.bit_or(bit_mask).alias(bits_column)
    )
    joined = df.join(
        F.broadcast(bloom_filter), word_index == F.col(word_column), "left"
    )
    might_match = F.col(bits_column).bitwiseAND(bit_mask).eqNullSafe(bit_mask)
    return joined.filter(might_match).drop(word_column, bits_column), joined.filter(
        ~might_match
    ).drop(word_column, bits_column)


def bloom_filter_join(
    df: DataFrame, keys: DataFrame, how: str, *, spread_by: Sequence[str]
) -> DataFrame:
    """Run a ``left_semi`` or ``left_anti`` :func:`lookup_join` on all columns of ``keys``, optimized for few matches.

    If ``keys`` is too large to broadcast, it is pruned with a Bloom filter before the shuffle, as is ``df``
    in a semi-join. Both sides are then read twice, so they should be materialized or cached.
    """
    join_columns = keys.columns
    # Equal values of different types hash differently, which would cause false negatives in the Bloom filter.
    if not fits_broadcast(keys) and df.select(*join_columns).dtypes == keys.dtypes:
        if how == "left_semi":
            df, _ = split_by_bloom_filter(df, keys)
        keys, _ = split_by_bloom_filter(keys, df.select(*join_columns))
    return lookup_join(
        df, keys, join_columns, how, spread_by=spread_by, salts=SMALL_SALT_COUNT
    )
