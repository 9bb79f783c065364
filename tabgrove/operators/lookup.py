"""Many-to-one joins that handle large lookup tables and skewed join keys."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, NumericType

from tabgrove.errors import RepeatedKeyError
from tabgrove.functions.columns import (
    column,
    columns,
    quote_identifier,
    require_columns,
)
from tabgrove.session import get_broadcast_threshold, get_shuffle_partitions
from tabgrove.sources.scratch import materialize_measured

# Maximum hash table size per task. Larger lookups use a sort-merge join, which can spill to disk.
HASH_TABLE_BYTES = 2**26

# Above this many lookup bytes per input row, most of the lookup is unused and worth pruning.
_OVERSIZE_BYTES_PER_ROW = 2**10

_MAX_HOT_KEYS = 50_000
_PROBED_SHARE = 0.01
_TINY_BYTES = 2**16

# A key bitmap holds at most 2^20 64-bit words, regardless of the number of keys.
_BITMAP_WORD_BITS = 20


@dataclass(frozen=True)
class HotKeys:
    """Salt bucket counts by key hash, for keys with more than half the average row count per task."""

    ways: dict[int, int]

    @classmethod
    def among(
        cls, counts: DataFrame, key_hash: Column, rows: Column, total_rows: int
    ) -> Self:
        """Detect hot keys from per-key row counts. The threshold limits them to fewer than twice the task count."""
        threshold = total_rows / min(
            2 * get_shuffle_partitions(counts.sparkSession), _MAX_HOT_KEYS
        )
        hot_keys = (
            counts.filter(rows > max(threshold, 1)).select(rows, key_hash).collect()
        )
        return cls(
            {
                hash_val: math.ceil(2 * count / threshold)
                for count, hash_val in sorted(hot_keys, reverse=True)
            }
        )

    def ways_of(self, key_hash: Column) -> Column:
        """Return a key's salt bucket count, or 1 if not hot. Spark scans maps linearly, so the hottest come first."""
        bucket_counts = expr(
            f"map({', '.join(f'{hash_val}L, {count}' for hash_val, count in self.ways.items())})"
        )
        return when(key_hash.isin(list(self.ways)), bucket_counts[key_hash]).otherwise(
            1
        )


@dataclass(frozen=True)
class Lookup:
    """A materialized table with one row per key, along with its estimated size."""

    table: DataFrame
    keys: list[str]
    size_bytes: int
    null_is_key: bool = False
    hot_keys: HotKeys | None = None

    @classmethod
    def build(
        cls, table: DataFrame, keys: Sequence[str], null_is_key: bool = False
    ) -> Self:
        """Materialize `table` so that joins never rescan its source. Raise `RepeatedKeyError` on duplicate keys."""
        lookup = cls.of_unique(table, keys, null_is_key)
        keys_not_null = reduce(
            lambda acc, key: acc & column(key).isNotNull(), keys, lit(True)
        )
        joinable_df = (
            lookup.table if null_is_key else lookup.table.filter(keys_not_null)
        )
        counts = joinable_df.groupBy(struct(*columns(keys)).alias("key")).count()
        if duplicate := counts.filter("count > 1").first():
            raise RepeatedKeyError(keys, duplicate["key"])
        return lookup

    @classmethod
    def of_unique(
        cls, table: DataFrame, keys: Sequence[str], null_is_key: bool = False
    ) -> Self:
        """Build a lookup without the uniqueness check, for a table already grouped by its keys."""
        materialized, (size,) = materialize_measured(table, _estimate_size_bytes(table))
        return cls(materialized, list(keys), size, null_is_key)

    @classmethod
    def of_groups(cls, table: DataFrame, keys: Sequence[str], count_col: str) -> Self:
        """Build a lookup from aggregates that will be joined back to their source rows.

        Hot keys are detected from the group sizes in `count_col`, which saves `join_lookups` a pass over those rows.
        """
        materialized, (size, total_rows) = materialize_measured(
            table, _estimate_size_bytes(table), F.sum(column(count_col))
        )
        lookup = cls(materialized, list(keys), size)
        if lookup.join_strategy(table.sparkSession) == "broadcast":
            return lookup
        hot_keys = HotKeys.among(
            materialized, _key_hash(lookup, keys), column(count_col), total_rows or 0
        )
        return replace(lookup, hot_keys=hot_keys)

    @property
    def values(self) -> list[str]:
        """The non-key columns that the lookup adds in a join."""
        return [name for name in self.table.columns if name not in self.keys]

    def renamed(self, mapping: dict[str, str]) -> Self:
        """Return a copy of the lookup with its columns renamed."""
        return replace(
            self,
            table=self.table.withColumnsRenamed(mapping),
            keys=[mapping.get(k, k) for k in self.keys],
        )

    def spread_like(self, rows: DataFrame) -> Self:
        """Return a copy with hot keys sampled from `rows`. Streams cannot be sampled, so pass historical data."""
        (hot_keys,), _ = _sample_key_stats(rows, [self])
        return replace(self, hot_keys=hot_keys)

    def join_strategy(self, spark: SparkSession) -> str:
        """Return the hint for the cheapest join strategy that the lookup's size allows."""
        if self.size_bytes <= get_broadcast_threshold(spark):
            return "broadcast"
        return (
            "shuffle_hash"
            if self.size_bytes <= HASH_TABLE_BYTES * get_shuffle_partitions(spark)
            else "merge"
        )


def join_lookups(rows: DataFrame, *lookups: Lookup) -> DataFrame:
    """Left join each lookup to `rows`, with nulls for unmatched keys. No rows are dropped or duplicated.

    Lookups within the session's broadcast threshold are broadcast. Larger ones use a shuffle join: a single pass over
    the keys of `rows` detects the hot keys for all of them, and those keys are salted to spread them across tasks.
    Streaming input uses the hot keys from `Lookup.spread_like`.
    """
    if not lookups:
        return rows
    require_columns(rows, [key for lookup in lookups for key in lookup.keys])
    strategies = [lookup.join_strategy(rows.sparkSession) for lookup in lookups]
    large = [
        lookup
        for lookup, strategy in zip(lookups, strategies)
        if strategy != "broadcast"
    ]
    small = [
        lookup
        for lookup, strategy in zip(lookups, strategies)
        if strategy == "broadcast"
    ]

    joined = reduce(
        _broadcast_join,
        small,
        reduce(_salted_join, _prepare_lookups(rows, large), rows),
    )
    output_cols = [
        *rows.columns,
        *(name for lookup in lookups for name in lookup.values),
    ]
    return (
        joined if joined.columns == output_cols else joined.select(columns(output_cols))
    )


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], suffix: str = "_right"
) -> DataFrame:
    """Left join `table`, which must have unique keys, appending `suffix` to its conflicting non-key column names."""
    renames = {
        name: name + suffix
        for name in table.columns
        if name in rows.columns and name not in keys
    }
    return join_lookups(rows, Lookup.build(table.withColumnsRenamed(renames), keys))


def membership_flag(
    rows: DataFrame, members: DataFrame, keys: Sequence[str], output: str
) -> DataFrame:
    """Add `output`, set to 1 if the row's key occurs in `members` and 0 otherwise. Null keys never match."""
    flags = members.select(columns(keys)).distinct().withColumn(output, lit(1))
    return join_lookups(rows, Lookup.of_unique(flags, keys)).withColumn(
        output, coalesce(column(output), lit(0))
    )


def semi_join_keys(
    rows: DataFrame, members: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key occurs in `members`. Either side may contain duplicate keys."""
    return (
        membership_flag(rows, members, keys, "_member")
        .filter(col("_member") == 1)
        .drop("_member")
    )


def filter_by_keys(rows: DataFrame, wanted: Lookup) -> DataFrame:
    """Filter a large table with few rows per key to the keys in `wanted`, without shuffling the whole table.

    If the key set is too large to broadcast, it is hashed into a fixed-size bitmap (a single-hash Bloom filter). This
    drops most non-matching rows as they are read, and an exact semi join removes the false positives.
    """
    lookup_df, conditions = _prepare_join(wanted)
    strategy = wanted.join_strategy(rows.sparkSession)
    candidates, _ = split_by_candidate_keys(rows, wanted)
    return (
        candidates
        if strategy == "broadcast"
        else candidates.join(lookup_df.hint(strategy), conditions, "left_semi")
    )


def split_by_candidate_keys(
    rows: DataFrame, wanted: Lookup
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches for the keys in `wanted`, without a shuffle."""
    filter_df, is_match = _prepare_join(wanted)
    if wanted.join_strategy(rows.sparkSession) != "broadcast":
        key_hash = _key_hash(wanted, wanted.keys)
        word_index = shiftrightunsigned(key_hash, 64 - _BITMAP_WORD_BITS)
        bit_mask = call_function(
            "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
        )
        filter_df = wanted.table.groupBy(word_index.alias("_word")).agg(
            bit_or(bit_mask).alias("_bits")
        )
        is_match = (word_index == col("_word")) & (
            col("_bits").bitwiseAND(bit_mask) != 0
        )
    return rows.join(broadcast(filter_df), is_match, "left_semi"), rows.join(
        broadcast(filter_df), is_match, "left_anti"
    )


def _prepare_lookups(rows: DataFrame, lookups: Sequence[Lookup]) -> list[Lookup]:
    """Detect each lookup's hot keys in `rows` and prune oversized lookups to the keys in use.

    Both decisions rely on a random sample of `rows`, which affects only the join plan, never the result.
    """
    prepared = [lookup for lookup in lookups if lookup.hot_keys]
    pending = [lookup for lookup in lookups if not lookup.hot_keys]
    if not pending or rows.isStreaming:
        return prepared + [replace(lookup, hot_keys=HotKeys({})) for lookup in pending]
    hot_keys_per_lookup, row_count = _sample_key_stats(rows, pending)
    for lookup, hot_keys in zip(pending, hot_keys_per_lookup):
        is_oversize = lookup.size_bytes > max(
            HASH_TABLE_BYTES, _OVERSIZE_BYTES_PER_ROW * row_count
        )
        prepared.append(
            replace(
                _prune_lookup(lookup, rows) if is_oversize else lookup,
                hot_keys=hot_keys,
            )
        )
    return prepared


def _sample_key_stats(
    rows: DataFrame, lookups: Sequence[Lookup]
) -> tuple[list[HotKeys], float]:
    """Sample `rows` in one pass and return each lookup's hot keys and the estimated total row count."""
    hashes = posexplode(
        array(*(_key_hash(lookup, lookup.keys) for lookup in lookups))
    ).alias("lookup_no", "hash")
    sampled = (
        rows.sample(_PROBED_SHARE, seed=0)
        .select(hashes)
        .groupBy("lookup_no", "hash")
        .count()
    )
    counts, (n_sampled,) = materialize_measured(
        sampled, expr("coalesce(sum(IF(lookup_no = 0, count, 0)), 0)")
    )
    per_lookup = (counts.filter(col("lookup_no") == i) for i in range(len(lookups)))
    return [
        HotKeys.among(df, col("hash"), col("count"), n_sampled) for df in per_lookup
    ], n_sampled / _PROBED_SHARE


def _prune_lookup(lookup: Lookup, rows: DataFrame) -> Lookup:
    used_keys = Lookup.of_unique(
        rows.select(columns(lookup.keys)).distinct(), lookup.keys, lookup.null_is_key
    )
    return Lookup.of_unique(
        filter_by_keys(lookup.table, used_keys), lookup.keys, lookup.null_is_key
    )


def _broadcast_join(rows: DataFrame, lookup: Lookup) -> DataFrame:
    lookup_df, conditions = _prepare_join(lookup)
    if lookup.size_bytes <= _TINY_BYTES:
        # Deduplicating removes no rows but proves key uniqueness, so Catalyst can drop the join if no value is used.
        lookup_df = lookup_df.coalesce(1).dropDuplicates(_join_key_aliases(lookup))
    return rows.join(broadcast(lookup_df), conditions, "left").drop(
        *_join_key_aliases(lookup)
    )


def _salted_join(rows: DataFrame, lookup: Lookup) -> DataFrame:
    lookup_df, conditions = _prepare_join(lookup)
    hot_keys = lookup.hot_keys
    if hot_keys.ways:
        # The partition ID spreads identical rows. Row order is not used, so a retried task produces the same salts.
        atomic_cols = [
            field.name
            for field in rows.schema
            if isinstance(field.dataType, AtomicType)
        ]
        row_hash = F.hash(spark_partition_id(), *columns(atomic_cols))
        rows = rows.withColumn(
            "_salt", pmod(row_hash, hot_keys.ways_of(_key_hash(lookup, lookup.keys)))
        )
        num_salts = hot_keys.ways_of(_key_hash(lookup, _join_key_aliases(lookup)))
        lookup_df = lookup_df.withColumn(
            "_copy", explode(sequence(lit(0), num_salts - 1))
        )
        conditions.append(col("_salt") == col("_copy"))
    hinted = lookup_df.hint(lookup.join_strategy(rows.sparkSession))
    return rows.join(hinted, conditions, "left").drop(
        "_salt", "_copy", *_join_key_aliases(lookup)
    )


def _join_key_aliases(lookup: Lookup) -> list[str]:
    return [f"_key_{i}" for i in range(len(lookup.keys))]


def _prepare_join(lookup: Lookup) -> tuple[DataFrame, list[Column]]:
    aliases = dict(zip(lookup.keys, _join_key_aliases(lookup)))
    conditions = [
        (
            column(key).eqNullSafe(col(alias))
            if lookup.null_is_key
            else column(key) == col(alias)
        )
        for key, alias in aliases.items()
    ]
    return lookup.table.withColumnsRenamed(aliases), conditions


def _key_hash(lookup: Lookup, col_names: Sequence[str]) -> Column:
    """Hash the join key consistently on both sides of the join, even if one side uses a wider type."""
    key_types = [lookup.table.schema[key].dataType for key in lookup.keys]
    return xxhash64(
        *(
            column(name).try_cast(data_type)
            for name, data_type in zip(col_names, key_types)
        )
    )


def _estimate_size_bytes(table: DataFrame) -> Column:
    """Estimate the hash table size of `table`: eight bytes per field, plus variable-width data."""
    size_exprs = [str(8 * (len(table.columns) + 2))]
    for field in table.schema:
        if not isinstance(field.dataType, NumericType):
            factor = 1 if isinstance(field.dataType, AtomicType) else 4
            size_exprs.append(
                f"{factor}L * coalesce(octet_length(string({quote_identifier(field.name)})), 0)"
            )
    return expr(f"coalesce(sum({' + '.join(size_exprs)}), 0)")
