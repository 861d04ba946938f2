"""Skew-resistant joins for data where a single key accounts for a large fraction of the rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellfade.llm.columns import unique_column_name

MAX_BROADCAST_BYTES_KEY = "spark.cellfade.llm.maxBroadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 << 20

# Estimated per-row size of a value with a few numeric fields plus its hash table entry.
_ROW_BYTES = 128


def fits_broadcast(df: DataFrame, key: str) -> bool:
    """Return whether ``df`` fits within the session's broadcast limit, assuming fixed-size non-key columns."""
    max_bytes = int(
        df.sparkSession.conf.get(MAX_BROADCAST_BYTES_KEY, str(_DEFAULT_BROADCAST_BYTES))
    )
    n_rows, key_bytes = df.agg(
        F.count("*"), F.sum(F.octet_length(F.col(key).cast("string")))
    ).first()
    return n_rows * _ROW_BYTES + (key_bytes or 0) <= max_bytes


def salt(df: DataFrame, salt_by: Column) -> Column:
    """Return a salt that spreads a key's rows across all shuffle partitions and is deterministic on task retries."""
    return F.pmod(
        F.xxhash64(salt_by),
        F.lit(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))),
    )


def left_join_lookup(
    df: DataFrame,
    name: str,
    key: Column,
    lookup: DataFrame,
    salt_by: Column,
    is_small: bool,
) -> DataFrame:
    """Add the ``value`` in ``lookup`` for each row's ``key`` as column ``name``, which must not exist in ``df``.

    This is a null-safe left join. If ``is_small`` is set, ``lookup`` is broadcast, so check its size first. Otherwise
    the join key is salted by ``salt_by``, and each lookup row is replicated only for the salts that occur with its key.
    """
    key_name = unique_column_name(df, "_key")
    salt_name = unique_column_name(df, "_salt")
    lookup = lookup.select(F.col("key").alias(key_name), F.col("value").alias(name))
    if is_small:
        return df.join(
            F.broadcast(lookup), key.eqNullSafe(F.col(key_name)), "left"
        ).drop(key_name)
    salted_keys = df.select(
        key.alias("wanted"), salt(df, salt_by).alias(salt_name)
    ).distinct()
    salted_lookup = salted_keys.join(
        lookup, F.col("wanted").eqNullSafe(F.col(key_name))
    ).drop("wanted")
    join_condition = key.eqNullSafe(F.col(key_name)) & (
        salt(df, salt_by) == F.col(salt_name)
    )
    return df.join(salted_lookup, join_condition, "left").drop(key_name, salt_name)


def with_group_min(df: DataFrame, key: str, value: str) -> DataFrame:
    """Add ``least``, the minimum ``value`` per non-null ``key``, without shuffling a key's rows to one partition."""
    salted = df.withColumn("salt", salt(df, F.col(value)))
    group_mins = salted.groupBy(key, "salt").agg(F.min(value).alias("least"))
    group_mins = group_mins.withColumn(
        "least", F.min("least").over(Window.partitionBy(key))
    )
    return salted.join(group_mins, [key, "salt"]).drop("salt")
