"""Upserts into plain Parquet, with I/O and shuffle costs that scale with batch size rather than table size."""

from collections.abc import Sequence
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from tabgrove.functions.columns import column, columns
from tabgrove.operators.lookup import Lookup, filter_by_keys, split_by_candidate_keys
from tabgrove.sources import files
from tabgrove.sources.journal import Journal

DELETED = "_deleted"
_VERSION = "_version"

# Rewrite the snapshot only once the change sets reach this fraction of its size, to bound write amplification.
REWRITE_SHARE = 0.25

# Maximum number of keys to push down as an IN filter, which lets the scan skip Parquet pages that cannot match.
_PUSHED_KEYS = 256


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a snapshot plus later change sets, each sorted by key.

    For each key, the row with the highest `order` values is kept, with nulls lowest. Without `order` columns, the
    latest row is kept. Writes are atomic. Once `compact_after` change sets accumulate, they are compacted to bound
    read cost. Cleanup of obsolete folders is left to the storage retention policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        order: Sequence[str] = (),
        compact_after: int = 16,
    ):
        self.spark = spark
        self.keys = list(keys)
        self.order = list(order)
        self.compact_after = compact_after
        self._journal = Journal(spark, path)

    def version(self) -> int | None:
        """Return the latest table version, or None if the table has not been created."""
        latest_entry = self._journal.latest()
        return latest_entry and latest_entry["version"]

    def exists(self) -> bool:
        return self.version() is not None

    def schema(self) -> StructType:
        return StructType.fromJson(self._state()["schema"])

    def create(self, rows: DataFrame, version: int = 0) -> None:
        """Write the initial snapshot. `rows` must have one row per key."""
        if self.exists():
            raise FileExistsError(f"{self._journal.folder} already holds a table")
        snapshot = self._write(rows, "snapshot")
        self._journal.append(
            version=version,
            schema=rows.schema.jsonValue(),
            snapshot=snapshot,
            changes=[],
            added=[],
        )

    def upsert(self, changes: DataFrame, version: int | None = None) -> None:
        """Insert or update one row per key, or delete the key where the optional `DELETED` column is true.

        Writing the change set does not read the snapshot. It gets the next `version` unless a later one is given.
        """
        if not self.exists():
            self.create(changes.drop(DELETED).limit(0))
        state = self._state()
        version = version or state["version"] + 1
        is_deleted = col(DELETED) if DELETED in changes.columns else lit(False)
        batch_df = changes.select(
            *columns(self.schema().names), is_deleted.alias(DELETED)
        )
        batch_df = batch_df.withColumn(_VERSION, lit(version).cast("long"))
        if self.order and state["changes"]:
            # Skip rows that do not supersede a recent change, such as those in a replayed batch.
            recent_changes_df = self._change_rows(state, state["changes"])
            batch_df = self._winners(recent_changes_df.unionByName(batch_df)).filter(
                col(_VERSION) == version
            )
        added = [self._write(batch_df, "changes")]
        state |= {
            "version": version,
            "changes": state["changes"] + added,
            "added": added,
        }
        if len(state["changes"]) >= self.compact_after:
            state |= self._compacted(state)
        self._journal.append(**state)

    def read(self, only: Lookup | None = None, version: int | None = None) -> DataFrame:
        """Read the table as of `version` (default: latest). Pass a `keys_of` lookup as `only` to filter by key."""
        return self._read(self._state(version), only)

    def keys_of(self, rows: DataFrame) -> Lookup:
        """Return a lookup of the distinct keys in `rows`."""
        return Lookup.of_unique(
            rows.select(columns(self.keys)).distinct(), self.keys, null_is_key=True
        )

    def changes_since(self, version: int) -> list[DataFrame]:
        """Return the change sets written after `version`, oldest first."""
        newer_states = takewhile(
            lambda state: state["version"] > version, self._journal.newest_first()
        )
        return [
            self._change_rows(state, state["added"])
            for state in newer_states
            if state["added"]
        ][::-1]

    def _state(self, version: int | None = None) -> dict:
        for entry in self._journal.newest_first():
            if version is None or entry["version"] <= version:
                return {
                    name: value for name, value in entry.items() if name != "number"
                }
        raise FileNotFoundError(f"{self._journal.folder} holds no table")

    def _read(self, state: dict, only: Lookup | None = None) -> DataFrame:
        snapshot_df = self._load(
            StructType.fromJson(state["schema"]), [state["snapshot"]]
        )
        changes_df = self._change_rows(state, state["changes"])

        def resolve_changes(rows: DataFrame) -> DataFrame:
            return (
                self._winners(rows)
                .filter(f"{DELETED} IS NOT TRUE")
                .select(columns(snapshot_df.columns))
            )

        if only:
            return resolve_changes(
                filter_by_keys(
                    changes_df.unionByName(snapshot_df, True).filter(
                        _build_pushdown_filter(only)
                    ),
                    only,
                )
            )
        if not state["changes"]:
            return snapshot_df
        candidates_df, unchanged_df = split_by_candidate_keys(
            snapshot_df, self.keys_of(changes_df)
        )
        return unchanged_df.unionByName(
            resolve_changes(changes_df.unionByName(candidates_df, True))
        )

    def _winners(self, rows: DataFrame) -> DataFrame:
        sort_order = (
            [*(key.desc() for key in columns(self.order)), _VERSION]
            if self.order
            else [desc(_VERSION)]
        )
        rank = row_number().over(
            Window.partitionBy(*columns(self.keys)).orderBy(*sort_order)
        )
        return rows.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")

    def _compacted(self, state: dict) -> dict:
        def get_size_bytes(name: str) -> int:
            return files.size_bytes(self.spark, self._journal.path(name))

        if sum(map(get_size_bytes, state["changes"])) >= REWRITE_SHARE * get_size_bytes(
            state["snapshot"]
        ):
            return {
                "snapshot": self._write(self._read(state), "snapshot"),
                "changes": [],
            }
        return {
            "changes": [
                self._write(
                    self._winners(self._change_rows(state, state["changes"])), "changes"
                )
            ]
        }

    def _write(self, rows: DataFrame, kind: str) -> str:
        name = self._journal.new_name(kind)
        rows.sortWithinPartitions(columns(self.keys)).write.parquet(
            self._journal.path(name)
        )
        return name

    def _change_rows(self, state: dict, names: Sequence[str]) -> DataFrame:
        return self._load(
            StructType.fromJson(state["schema"])
            .add(DELETED, "boolean")
            .add(_VERSION, "long"),
            names,
        )

    def _load(self, schema: StructType, names: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*map(self._journal.path, names))


def _build_pushdown_filter(wanted: Lookup) -> Column:
    """Build a Parquet pushdown predicate on the first key column that matches a superset of the `wanted` rows."""
    key = column(wanted.keys[0])
    values = [value for (value,) in wanted.table.select(key).take(_PUSHED_KEYS + 1)]
    if len(values) <= _PUSHED_KEYS:
        return key.isin([value for value in values if value is not None]) | key.isNull()
    return key.between(*wanted.table.agg(F.min(key), F.max(key)).first()) | key.isNull()
