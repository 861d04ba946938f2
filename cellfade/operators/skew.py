"""Mitigate data skew when a single key, such as an endurance car, accounts for a large share of the rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from cellfade.functions.sql import quote_identifier, quote_identifiers
from cellfade.operators.batches import create_local_df
from cellfade.sources.workspace import materialize

GROUP_ROWS_SETTING = "spark.cellfade.maxGroupRows"
DEFAULT_GROUP_ROWS = 20_000

# Caps the broadcast list of heavy keys. Beyond this, every unlisted key is salted like the smallest listed key.
MAX_HEAVY_KEYS = 10_000

# With fewer heavy keys than this, an IN filter is also pushed down so scans can skip files without them.
_MAX_NAMED_KEYS = 100

# Salt buckets are hash-partitioned, so smaller buckets balance the tasks better.
PIECES_PER_LIMIT = 4
_PIECES_PER_PARTITION = 16

SALT = "_salt"

# Caps the broadcast in ``build_key_prefilter``, which takes eight bytes per key.
MAX_BROADCAST_KEYS = 4_000_000

# Hashing every column of a wide row would cost more than shuffling it.
_SALT_COLUMNS = 6


def group_row_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows per key to process together. Larger groups are split."""
    return int(spark.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS)))


@dataclass(frozen=True)
class HeavyKeys:
    """A table's skewed keys: those with more rows than ``group_row_limit``. Null is treated as a regular key.

    ``heaviest`` contains at most ``MAX_HEAVY_KEYS`` keys and is safe to broadcast; ``row_counts`` lists
    their counts in descending order. ``every`` contains all heavy keys and is unbounded. ``may_be_heavy``
    is a predicate that matches every heavy-key row, with possible false positives.
    """

    keys: tuple[str, ...]
    limit: int
    row_counts: list[int]
    heaviest: DataFrame
    every: DataFrame
    may_be_heavy: Column

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> "HeavyKeys":
        """Detect heavy keys by counting rows per key, reading only the key columns."""
        limit = group_row_limit(df.sparkSession)
        heavy_keys_df = (
            df.groupBy(*quote_identifiers(keys))
            .agg(F.expr("count(*) AS _key_rows"))
            .filter(f"_key_rows > {limit}")
        )
        top_rows = heavy_keys_df.orderBy(F.desc("_key_rows")).take(MAX_HEAVY_KEYS)
        top_keys_df = (
            create_local_df(df.sparkSession, top_rows, heavy_keys_df.schema)
            if top_rows
            else heavy_keys_df.limit(0)
        )
        return cls(
            tuple(keys),
            limit,
            [row["_key_rows"] for row in top_rows],
            top_keys_df,
            heavy_keys_df,
            _key_filter_condition(df, keys, top_rows),
        )

    def __bool__(self) -> bool:
        return bool(self.row_counts)

    @property
    def are_few(self) -> bool:
        """Whether ``heaviest`` contains every heavy key."""
        return len(self.row_counts) < MAX_HEAVY_KEYS

    @property
    def listed(self) -> DataFrame:
        """All heavy keys, without their row counts."""
        return (self.heaviest if self.are_few else self.every).drop("_key_rows")

    def with_sizes(self, df: DataFrame, name: str) -> DataFrame:
        """Filter to heavy-key rows and add each key's row count as column ``name``."""
        counts_df = (self.heaviest if self.are_few else self.every).withColumnRenamed(
            "_key_rows", name
        )
        return self.join_heavy(df, counts_df, "inner")

    def salted(self, df: DataFrame) -> DataFrame:
        """Add a ``SALT`` column that splits heavy keys into small buckets and is 0 for other keys.

        The salt depends on the row's leading columns and input partition, but not on row order, so task
        retries assign the same salts and duplicate rows can still be spread across buckets.
        """
        if not self:
            return df.withColumn(SALT, F.lit(0))
        hashable_cols = quote_identifiers(
            field.name for field in df.schema if not isinstance(field.dataType, MapType)
        )
        hash_sql = f"xxhash64({', '.join(hashable_cols[:_SALT_COLUMNS])}, spark_partition_id())"
        return (
            self._counted(df)
            .withColumn(SALT, F.expr(f"int(pmod({hash_sql}, {self._pieces}))"))
            .drop("_key_rows")
        )

    def clustered(self, df: DataFrame) -> DataFrame:
        """Repartition so that each non-heavy key, and each salt bucket of a heavy key, is in a single partition."""
        if not self:
            return df.repartition(*quote_identifiers(self.keys))
        return (
            self.salted(df).repartition(*quote_identifiers(self.keys), SALT).drop(SALT)
        )

    def join(self, df: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
        """Perform a salted join to a lookup table with few rows per key, replicating them for each salt bucket."""
        if not self:
            return null_safe_join(df, lookup_df, self.keys, how)
        if self.are_few:
            salted_df = self.salted(df)
            salts = F.expr(f"explode(sequence(0, {self._pieces} - 1))")
            replicated_df = (
                self._counted(lookup_df).withColumn(SALT, salts).drop("_key_rows")
            )
        else:
            # Every key is salted in this case, so replicate lookup rows only for the salts that occur.
            salted_df = materialize(self.salted(df))
            replicated_df = null_safe_join(
                salted_df.select(*quote_identifiers(self.keys), SALT).distinct(),
                lookup_df,
                self.keys,
                "inner",
            )
        return null_safe_join(salted_df, replicated_df, [*self.keys, SALT], how).drop(
            SALT
        )

    def join_heavy(self, df: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
        """Join to a table with one row per heavy key, using a broadcast join if ``are_few``, else a salted join."""
        if self.are_few:
            return null_safe_join(df, lookup_df, self.keys, how, broadcast=True)
        return self.join(df, lookup_df, how)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split ``df`` into non-heavy-key and heavy-key rows. The latter is None if there are no heavy keys."""
        if not self:
            return df, None
        candidates_df = df.filter(self.may_be_heavy)
        return self.join_heavy(df, self.listed, "left_anti"), self.join_heavy(
            candidates_df, self.listed, "left_semi"
        )

    @property
    def _pieces(self) -> str:
        """SQL for a key's salt bucket count, capped per shuffle partition since more would not improve balance."""
        max_buckets = _PIECES_PER_PARTITION * int(
            self.heaviest.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        row_count_sql = (
            f"coalesce(_key_rows, {0 if self.are_few else self.row_counts[-1]}L)"
        )
        return f"int(greatest(least(ceil({row_count_sql} * {PIECES_PER_LIMIT} / {self.limit}), {max_buckets}), 1))"

    def _counted(self, df: DataFrame) -> DataFrame:
        return null_safe_join(df, self.heaviest, self.keys, "left", broadcast=True)


def _key_filter_condition(
    df: DataFrame, keys: Sequence[str], key_rows: Sequence[Row]
) -> Column:
    """Build a predicate that matches at least the rows whose keys appear in ``key_rows``.

    Only string columns are filtered, since other types may change on a round trip through the driver.
    """
    condition = F.lit(True)
    if 0 < len(key_rows) < min(_MAX_NAMED_KEYS, MAX_HEAVY_KEYS):
        for position, field in enumerate(df.select(*quote_identifiers(keys)).schema):
            if field.dataType == StringType():
                column = F.col(quote_identifier(field.name))
                values = {row[position] for row in key_rows}
                in_values = column.isin(sorted(values - {None}))
                condition &= (
                    (in_values | column.isNull()) if None in values else in_values
                )
    return condition


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    broadcast: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null join keys match each other."""
    aliases = {key: f"_right_{position}" for position, key in enumerate(keys)}
    right = right.withColumnsRenamed(aliases)
    condition = F.expr(
        " AND ".join(
            f"{quote_identifier(key)} <=> {alias}" for key, alias in aliases.items()
        )
    )
    return left.join(F.broadcast(right) if broadcast else right, condition, how).drop(
        *aliases.values()
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a lookup table with few rows per key."""
    return HeavyKeys.find(df, keys).join(df, lookup_df, how)


def build_key_prefilter(
    keys_df: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Build a map-side filter that drops rows whose keys are not in ``keys_df``, so later joins shuffle less.

    Keys are compared by hash, so false positives are possible. The filter is a no-op if ``keys_df`` is
    too large to broadcast. ``keys_df`` is read more than once and should be materialized.
    """
    if keys_df.count() > MAX_BROADCAST_KEYS:
        return lambda df: df
    key_hash = F.xxhash64(*quote_identifiers(keys))
    hashes_df = F.broadcast(keys_df.select(key_hash.alias("_wanted")))
    return lambda df: df.join(hashes_df, key_hash == F.col("_wanted"), "left_semi")


def repartition_and_sort(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` and sort each partition by them. The input must have no heavy keys."""
    return df.repartition(*quote_identifiers(keys)).sortWithinPartitions(
        *quote_identifiers(keys)
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition an input of a few small files so that expensive per-row work uses every core.

    Larger inputs already have enough partitions and are not shuffled. Call this before any join or
    aggregation, since reading the partition count would trigger their execution.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    is_small = (
        df.rdd.getNumPartitions() <= parallelism and len(df.inputFiles()) < parallelism
    )
    return df.repartition(parallelism) if is_small else df
