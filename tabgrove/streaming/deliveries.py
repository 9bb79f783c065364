"""Daily counts over feed deliveries, with state that stays bounded as the feed grows."""

from collections.abc import Iterable
from datetime import timedelta
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    min_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from tabgrove.functions.dates import utc_date
from tabgrove.operators.relational import union_all
from tabgrove.session import run_concurrently
from tabgrove.sources.journal import Journal
from tabgrove.sources.scratch import materialize, materialize_measured
from tabgrove.sources.tables import DELIVERIES_SCHEMA
from tabgrove.streaming.feed import build_quality_flags
from tabgrove.streaming.job import StreamJob

DEFAULT_MAX_DELAY = timedelta(hours=48)

_RECORD_KEYS = ["record_id", "received_at"]
_LEDGER_SCHEMA = "record_id bigint, received_at timestamp, recorded_on date"


class DeliveryProfile(StreamJob):
    """Counts distinct records per UTC recording date with bounded state, handling duplicate and late deliveries.

    Deliveries must arrive ordered by `delivered_at` and `delivery_id`. They are deduplicated on `record_id` and
    `received_at`, keeping the first. Each step writes its newly counted records to its own ledger, and a micro-batch
    reads only the ledgers that overlap the last `max_delay`; older ledgers are no longer part of the streaming state.

    A delivery that arrives more than `max_delay` after its `received_at` is overdue and stored separately. `recover`
    deduplicates these against the older ledgers and counts the new records. It runs every `recover_every` batches and
    at the end of `catch_up`.
    """

    schema = DELIVERIES_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        max_delay: timedelta = DEFAULT_MAX_DELAY,
        recover_every: int = 64,
    ):
        super().__init__(spark, output_dir)
        self.recover_every = recover_every
        delay_micros = unix_micros("delivered_at") - unix_micros("received_at")
        self._is_overdue = coalesce(
            delay_micros > max_delay // timedelta(microseconds=1), lit(False)
        )
        self._journal = Journal(spark, f"{output_dir}/steps")

    def result(self) -> DataFrame:
        """Return the `FeedProfile` counts plus `delivery_count`, `overdue_deliveries` and `recovered_records`."""
        latest_step = self._journal.latest()
        if latest_step is None:
            raise FileNotFoundError(f"{self.output_dir} holds no counts yet")
        return self.spark.read.parquet(*self._paths([latest_step], "days"))

    def overdue(self) -> DataFrame:
        """Return all overdue deliveries, including those already recovered."""
        return self._overdue_of(self._journal.matching(is_recovery=False))

    def catch_up(self, input_dir: str, partitions: int | None = None) -> None:
        super().catch_up(input_dir, partitions)
        self.recover()

    def recover(self) -> None:
        """Count the overdue deliveries stored since the last recovery."""
        if pending_steps := self._unrecovered():
            step = self._count(
                self._overdue_of(pending_steps), self._journal.new_name("recovery")
            )
            self._journal.append(
                batch_no=pending_steps[0]["batch_no"], is_recovery=True, **step
            )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._apply)

    def _apply(self, batch_df: DataFrame, batch_no: int) -> None:
        latest_step = self._journal.latest()
        if not latest_step or latest_step["batch_no"] < batch_no:
            step_name = self._journal.new_name("batch")
            step, _ = run_concurrently(
                self.spark,
                lambda: self._count(batch_df.filter(~self._is_overdue), step_name),
                lambda: batch_df.filter(self._is_overdue).write.parquet(
                    f"{self._journal.path(step_name)}/overdue"
                ),
            )
            self._journal.append(batch_no=batch_no, is_recovery=False, **step)
        if len(self._unrecovered()) >= self.recover_every:
            self.recover()

    def _count(self, deliveries_df: DataFrame, step_name: str) -> dict:
        """Write a step's ledger and the updated daily counts, and return the metadata for its journal entry."""
        flags = build_quality_flags(deliveries_df)
        fields = {
            "recorded_on": utc_date(col("recorded_at")),
            **flags,
            "recovered_records": self._is_overdue,
        }
        record = struct(*(column.alias(name) for name, column in fields.items()))
        first_record = min_by(record, struct("delivered_at", "delivery_id"))
        grouped_df = deliveries_df.groupBy(*_RECORD_KEYS).agg(
            first_record.alias("first"),
            count("*").alias("deliveries"),
            count_if(self._is_overdue).alias("overdue"),
        )
        received = unix_micros("received_at")
        records_df, (min_received, max_received) = materialize_measured(
            grouped_df, F.min(received), F.max(received)
        )

        ledger_df = self._ledger_from(min_received).select(
            *_RECORD_KEYS, struct("recorded_on").alias("known")
        )
        recorded_on = when(isnull("known"), col("first.recorded_on")).otherwise(
            col("known.recorded_on")
        )
        joined_df = materialize(
            records_df.join(ledger_df, _RECORD_KEYS, "left").withColumn(
                "recorded_on", recorded_on
            )
        )
        increments_df = joined_df.groupBy("recorded_on").agg(
            expr("count_if(known IS NULL) AS record_count"),
            *(
                expr(f"count_if(known IS NULL AND first.{flag}) AS {flag}")
                for flag in flags
            ),
            expr("sum(deliveries) AS delivery_count"),
            expr("sum(overdue) AS overdue_deliveries"),
            expr(
                "count_if(known IS NULL AND first.recovered_records) AS recovered_records"
            ),
        )
        previous_step = self._journal.latest()
        step_dir = self._journal.path(step_name)
        counts_df = union_all(
            [increments_df, self.result()] if previous_step else [increments_df]
        )
        totals_df = counts_df.groupBy("recorded_on").agg(
            *(F.sum(name).alias(name) for name in increments_df.columns[1:])
        )
        run_concurrently(
            self.spark,
            lambda: joined_df.filter("known IS NULL")
            .select(*_RECORD_KEYS, "recorded_on")
            .write.parquet(f"{step_dir}/ledger"),
            lambda: totals_df.write.parquet(f"{step_dir}/days"),
        )
        high_water_marks = [
            ts
            for ts in (max_received, previous_step and previous_step["reaches"])
            if ts is not None
        ]
        return {"name": step_name, "reaches": max(high_water_marks, default=None)}

    def _ledger_from(self, start_micros: int | None) -> DataFrame:
        """Return the already counted records received at or after `start_micros` (epoch microseconds)."""

        def overlaps_range(step: dict) -> bool:
            return (
                None not in (start_micros, step["reaches"])
                and step["reaches"] >= start_micros
            )

        paths = self._paths(
            takewhile(overlaps_range, self._journal.newest_first()), "ledger"
        )
        start_time = timestamp_micros(lit(start_micros).cast("long"))
        return (
            self.spark.read.schema(_LEDGER_SCHEMA)
            .parquet(*paths)
            .filter(col("received_at") >= start_time)
        )

    def _unrecovered(self) -> list[dict]:
        return list(
            takewhile(
                lambda step: not step["is_recovery"], self._journal.newest_first()
            )
        )

    def _overdue_of(self, steps: Iterable[dict]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *self._paths(steps, "overdue")
        )

    def _paths(self, steps: Iterable[dict], table: str) -> list[str]:
        return [f"{self._journal.path(step['name'])}/{table}" for step in steps]
