"""Persisted tables maintained incrementally from a change feed of passenger inserts, updates and withdrawals."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from tabgrove.functions import passenger
from tabgrove.functions.columns import require_columns
from tabgrove.functions.missing import normalize_nulls
from tabgrove.functions.numeric import smoothed_rate
from tabgrove.operators.relational import tagged_union, union_all
from tabgrove.sources.keyed_table import DELETED, KeyedTable
from tabgrove.sources.scratch import materialize
from tabgrove.sources.tables import ID, LABEL

_METADATA_COLUMNS = ("record_id", "recorded_at", "withdrawn")
_ORDERING_COLUMNS = ("recorded_at", "record_id")


def get_latest_records(df: DataFrame) -> DataFrame:
    """Return each passenger's latest record by `recorded_at` (null is oldest), breaking ties by highest `record_id`."""
    record = struct(*(name for name in df.columns if name != ID))
    return (
        df.groupBy(ID)
        .agg(max_by(record, struct(*_ORDERING_COLUMNS)).alias("latest"))
        .select(ID, "latest.*")
    )


class PassengerTable:
    """A table of the latest record per passenger across all merged batches.

    Merges are idempotent and order-independent. A withdrawal is stored as a tombstone that nulls the passenger's
    fields but keeps the ordering columns, so a late-arriving older record cannot restore the passenger.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.stored = KeyedTable(spark, path, [ID], order=_ORDERING_COLUMNS)

    def start_from(self, snapshot_df: DataFrame) -> None:
        """Initialize the table from a snapshot if it does not exist. Any feed record supersedes a snapshot row."""
        if not self.stored.exists():
            defaults = {
                "record_id": "bigint(NULL)",
                "recorded_at": "timestamp(NULL)",
                "withdrawn": "false",
            }
            self.stored.create(
                normalize_nulls(snapshot_df).withColumns(
                    {name: expr(v) for name, v in defaults.items()}
                )
            )

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert a batch of records without reading the existing rows."""
        data_cols = [
            name
            for name in self.stored.schema().names
            if name not in (ID, *_METADATA_COLUMNS)
        ]
        require_columns(batch_df, [ID, *_METADATA_COLUMNS, *data_cols])
        withdrawn = coalesce("withdrawn", lit(False))
        masked_exprs = {name: when(~withdrawn, col(name)) for name in data_cols}
        updates_df = normalize_nulls(
            batch_df.select(ID, *_METADATA_COLUMNS, *data_cols)
        ).withColumns({**masked_exprs, "withdrawn": withdrawn})
        self.stored.upsert(get_latest_records(updates_df))

    def current(self) -> DataFrame:
        """Return active passengers with their source `record_id`, which is null for unchanged snapshot rows."""
        return (
            self.stored.read().filter("NOT withdrawn").drop("recorded_at", "withdrawn")
        )


class OutcomeCounts:
    """Counts of `passengers`, `labelled_rows` and `positives` in a `PassengerTable`, grouped by `key`.

    Each refresh reads the before and after images of the changed passengers and applies the delta. If a job stops
    between writing the two tables, the next `refresh` catches up.
    """

    _COUNTS = ("passengers", "labelled_rows", "positives")

    def __init__(self, passengers: PassengerTable, path: str, name: str, key: Column):
        self.passengers = passengers
        self.name = name
        self.key = key
        self.stored = KeyedTable(passengers.stored.spark, path, [name])

    def refresh(self) -> None:
        source = self.passengers.stored
        if not self.stored.exists():
            self.stored.create(
                self._tally(self.passengers.current().withColumn("sign", lit(1))),
                source.version(),
            )
        last_version = self.stored.version()
        if change_sets := source.changes_since(last_version):
            changed_keys = source.keys_of(union_all(change_sets))
            signed_df = tagged_union(
                {
                    1: source.read(changed_keys),
                    -1: source.read(changed_keys, last_version),
                },
                tag="sign",
            )
            deltas_df = materialize(self._tally(signed_df.filter("NOT withdrawn")))
            sum_exprs = [F.sum(name).alias(name) for name in self._COUNTS]
            updated_df = (
                self.stored.read(self.stored.keys_of(deltas_df))
                .unionByName(deltas_df)
                .groupBy(self.name)
                .agg(*sum_exprs)
            )
            self.stored.upsert(
                updated_df.withColumn(DELETED, col("passengers") == 0), source.version()
            )

    def _tally(self, signed_df: DataFrame) -> DataFrame:
        conditions = ("true", f"{LABEL} IS NOT NULL", f"{LABEL} = 1")
        count_exprs = [
            expr(f"sum(IF({cond}, sign, 0)) AS {name}")
            for cond, name in zip(conditions, self._COUNTS)
        ]
        return signed_df.groupBy(self.key.alias(self.name)).agg(*count_exprs)


class FamilyCodes(OutcomeCounts):
    """Family target encodings, equivalent to fitting a `TargetEncoder` on the current labelled passengers."""

    def __init__(self, passengers: PassengerTable, path: str):
        super().__init__(
            passengers, path, "family", passenger.surname(col("full_name"))
        )

    def current(self) -> DataFrame:
        """Compute the encodings on read. Only counts are stored, because every encoding depends on the global prior."""
        counts_df = self.stored.read().filter("labelled_rows > 0")
        prior = counts_df.agg(
            try_divide(F.sum("positives"), F.sum("labelled_rows"))
        ).first()[0]
        encoding = smoothed_rate(
            col("labelled_rows"), col("positives"), lit(prior).cast("double")
        )
        return counts_df.select(
            "family", "labelled_rows", "positives", encoding.alias("family_code")
        )


class TicketRates(OutcomeCounts):
    """Per-ticket counts of active passengers and outcome rates among the labelled ones."""

    def __init__(self, passengers: PassengerTable, path: str):
        super().__init__(passengers, path, "ticket", col("ticket"))

    def current(self) -> DataFrame:
        counts_df = self.stored.read().filter("ticket IS NOT NULL")
        return counts_df.selectExpr(
            "ticket",
            "passengers AS ticket_frequency",
            "labelled_rows",
            "try_divide(positives, labelled_rows) AS outcome_rate",
        )
