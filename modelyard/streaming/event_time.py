"""Event-time handling for stateful streams with out-of-order, late or wrongly timestamped rows.

By default, Spark advances its watermark based on the maximum event time seen and silently drops
rows behind it. To avoid this, two queries run concurrently. The ingestion query reads new rows,
advances an outlier-resistant watermark, quarantines late rows and forwards the rest in steps
ordered by event time. The stateful query uses only that watermark, so it never receives a row
that it would drop.
"""

import logging
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    lpad,
    percentile_approx,
    size,
    timestamp_micros,
    when,
)

from modelyard.functions.periods import microseconds_since_epoch
from modelyard.session import cached, create_local_dataframe
from modelyard.sources import files
from modelyard.sources.tables import Table
from modelyard.streaming.runner import (
    TriggerConfig,
    build_batch_writer,
    run_foreach_batch,
    managed_query,
)

log = logging.getLogger(__name__)

SECOND = 1_000_000
HOUR = 3_600 * SECOND

# Spark's watermark starts at 1970, so event times are microseconds since about 3,000 years earlier.
EPOCH_OFFSET = 10**17
MAX_EVENT_TIME = 10 * EPOCH_OFFSET
UNBOUNDED_WATERMARK_DELAY = "100000000 days"

WATERMARK_SCHEMA = (
    "before bigint, after bigint, staged string, "
    "sources array<struct<reading bigint, n_unread bigint, unread bigint>>"
)
WORKING_COLUMNS = ("source", "moment", "closes_at")


@dataclass(frozen=True)
class WatermarkPolicy:
    """Settings that control how a stream derives its watermark from event times.

    A source's watermark advances to a given time once at least ``quorum`` of its new rows, and at
    least ``quorum_share`` of them, are at or after that time. The global watermark is the minimum
    across sources, minus ``lateness_hours``. A backlog is processed in steps of about
    ``rows_per_step`` rows to bound the state size.

    At the end of a run, the input is treated as complete and all pending state is permanently
    finalized. Set ``more_to_come`` to keep it open for the next run.
    """

    quorum: int = 20
    quorum_share: float = 0.01
    lateness_hours: float = 0.0
    rows_per_step: int = 1_000_000_000
    more_to_come: bool = False

    def __post_init__(self) -> None:
        if min(self.quorum, self.rows_per_step) < 1 or self.lateness_hours < 0:
            raise ValueError(
                "quorum and rows_per_step are at least 1, and lateness_hours 0."
            )


def to_event_micros(timestamp: Column | str) -> Column:
    """Convert a timezone-naive timestamp to epoch microseconds plus ``EPOCH_OFFSET``."""
    return microseconds_since_epoch(timestamp) + EPOCH_OFFSET


def with_event_time(df: DataFrame, time_col: str) -> DataFrame:
    """Mark ``time_col`` as the event time for state eviction, without advancing the watermark."""
    return df.withColumn(time_col, timestamp_micros(time_col)).withWatermark(
        time_col, UNBOUNDED_WATERMARK_DELAY
    )


class EventTimeIngestor:
    """Ingests streaming ``sources`` into ``folder``.

    Each source has a ``moment`` event-time column and may have ``closes_at``, the row's expiry
    time. Rows that arrive after expiry or have a null event time go to the ``set_aside`` table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        sources: Mapping[str, DataFrame],
        clock: WatermarkPolicy,
    ):
        self.spark = spark
        self.folder = folder
        self.sources = sources
        self.clock = clock
        tagged_dfs = (
            df.withColumn("source", lit(name)) for name, df in sources.items()
        )
        self._arrivals = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged_dfs
        )
        self._schema = self._arrivals.withColumn(
            "known_at", col("moment")
        ).schema.toNullable()
        self._inbox = f"{folder}/inbox"
        self._readings = Table(spark, f"{folder}/clock", WATERMARK_SCHEMA)
        quarantine_schema = self._arrivals.drop(*WORKING_COLUMNS).schema
        self.set_aside = Table(spark, f"{folder}/set_aside", quarantine_schema)
        files.make_folder(spark, self._inbox)
        reader = spark.readStream.schema(self._schema)
        self._events = reader.parquet(self._inbox, recursiveFileLookup=True)

    def stream(self, source: str) -> DataFrame:
        """Stream a source's rows. ``known_at`` is the later of event time and arrival watermark."""
        return self._only(source, self._events)

    def taken_in(self, source: str) -> DataFrame:
        """Return all rows ingested so far for ``source`` as a batch DataFrame."""
        reader = self.spark.read.schema(self._schema)
        return self._only(source, reader.parquet(self._inbox, recursiveFileLookup=True))

    def run(
        self,
        result_df: DataFrame,
        batch_handler: Callable[[DataFrame, int], None],
        pacing: TriggerConfig,
        on_caught_up: Callable[[int], None] = lambda since: None,
        period: int = HOUR,
    ) -> None:
        """Pass each batch of ``result_df`` (built on ``stream``) and its ID to ``batch_handler``.

        Use ``on_caught_up`` for work that is too expensive to run per batch. It is called when the
        watermark enters a new ``period`` and at the end of a run, after all available input is
        processed. It receives a lower bound on the event times added or finalized since the
        previous call. The call may be repeated after a restart.
        """
        heartbeats_df = self._events.where("source IS NULL").select(
            timestamp_micros("moment")
        )
        heartbeats_df = heartbeats_df.toDF("tick").withWatermark("tick", "1 second")
        writer = build_batch_writer(
            result_df.unionByName(heartbeats_df, allowMissingColumns=True),
            lambda batch_df, batch_id: batch_handler(
                batch_df.where("tick IS NULL").drop("tick"), batch_id
            ),
            self.folder,
        )
        writer = writer.outputMode("append").trigger(
            processingTime=pacing.every or "0 seconds"
        )
        watermark_conf = {"spark.sql.streaming.multipleWatermarkPolicy": "max"}
        with managed_query(self.spark, writer, self.folder, watermark_conf) as query:
            is_callback_deferred = True

            def catch_up(
                old_watermark: int, new_watermark: int = MAX_EVENT_TIME
            ) -> None:
                nonlocal is_callback_deferred
                query.processAllAvailable()
                # Deferred work always falls within this period, so it need not be checkpointed.
                period_start = old_watermark - (old_watermark - EPOCH_OFFSET) % period
                is_callback_deferred = new_watermark < period_start + period
                if not is_callback_deferred:
                    on_caught_up(period_start - HOUR)

            def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
                if not self._readings.has_batch(batch_id):
                    with cached(batch_df) as cached_df:
                        self._stage(cached_df, batch_id)
                state = self._last_reading()
                staged_names = files.list_folder(self.spark, state["staged"])
                for step_dir in sorted(
                    name for name in staged_names if name.startswith("step=")
                ):
                    query.processAllAvailable()
                    name = f"{batch_id:012d}-{step_dir.removeprefix('step=')}"
                    files.move(
                        self.spark,
                        f"{state['staged']}/{step_dir}",
                        f"{self._inbox}/{name}",
                    )
                catch_up(state["before"], state["after"])

            already_ended = self._has_ended()
            if already_ended:
                catch_up(self._last_reading()["after"])
            run_foreach_batch(
                self._arrivals, ingest_batch, f"{self.folder}/intake", pacing
            )
            if not (already_ended or self.clock.more_to_come or pacing.every):
                final_heartbeat = {
                    "part-0.parquet": files.to_parquet_bytes(
                        {"moment": [MAX_EVENT_TIME]}
                    )
                }
                files.create_folder_atomically(
                    self.spark, f"{self._inbox}/end", final_heartbeat
                )
                is_callback_deferred = True
            if is_callback_deferred and not pacing.every:
                catch_up(self._last_reading()["after"])

    def _only(self, source: str, events_df: DataFrame) -> DataFrame:
        source_df = events_df.where(col("source") == source)
        return source_df.select(*self.sources[source].columns, "known_at")

    def _has_ended(self) -> bool:
        return files.exists(self.spark, f"{self._inbox}/end")

    def _last_reading(self) -> dict:
        if self._readings.exists():
            return self._readings.read().first().asDict(recursive=True)
        return {"after": 0, "sources": [_caught_up_source_state(0)] * len(self.sources)}

    def _stage(self, df: DataFrame, batch_id: int) -> None:
        """Stage a batch as steps that each end in a heartbeat. Saving the watermark commits it."""
        previous_state = self._last_reading()
        event_time = col("moment")
        current_watermark = (
            MAX_EVENT_TIME if self._has_ended() else previous_state["after"]
        )
        is_late = event_time.isNull() | coalesce(
            col("closes_at") < current_watermark, lit(False)
        )
        counts = (count(self._seconds(source)) for source in self.sources)
        n_late, *counts = df.agg(count_if(is_late), *counts).first()
        if n_late:
            log.warning(
                "%d rows came too late, and are in %s.", n_late, self.set_aside.path
            )
            self.set_aside.append(df.where(is_late), batch_id)

        source_states, boundaries = self._read_clock(
            df, counts, previous_state["sources"]
        )
        min_source_watermark = min(state["reading"] for state in source_states)
        new_watermark = max(
            previous_state["after"],
            min_source_watermark - int(self.clock.lateness_hours * HOUR),
        )
        crossed_boundaries = F.filter(
            lit(boundaries).cast("array<bigint>"),
            lambda boundary: boundary <= event_time,
        )
        step_columns = {
            "known_at": greatest(event_time, lit(current_watermark)),
            "step": size(crossed_boundaries),
        }
        step_watermarks = [
            min(boundary, new_watermark) for boundary in (*boundaries, new_watermark)
        ]
        heartbeats = (
            {"step": step, "moment": watermark}
            for step, watermark in enumerate(step_watermarks)
        )
        steps_df = (
            df.where(~is_late)
            .withColumns(step_columns)
            .unionByName(
                create_local_dataframe(
                    self.spark, heartbeats, "step int, moment bigint"
                ),
                allowMissingColumns=True,
            )
        )
        staging_dir = f"{self.folder}/intake/staged/{uuid.uuid4().hex}"
        steps_df = steps_df.withColumn("step", lpad("step", 9, "0"))
        steps_df.write.parquet(staging_dir, partitionBy="step")
        new_state = {
            "before": previous_state["after"],
            "after": new_watermark,
            "staged": staging_dir,
            "sources": source_states,
        }
        self._readings.replace(
            create_local_dataframe(self.spark, [new_state], WATERMARK_SCHEMA), batch_id
        )

    @staticmethod
    def _seconds(source: str) -> Column:
        return when(col("source") == source, expr(f"moment DIV {SECOND}"))

    def _read_clock(
        self, df: DataFrame, counts: list[int], sources: list[dict]
    ) -> tuple[list[dict], list[int]]:
        """Return each source's updated watermark state and the event-time step boundaries."""
        n_steps = max(1, -(-sum(counts) // self.clock.rows_per_step))
        step_quantiles = [step / n_steps for step in range(n_steps)]
        quorum_fractions = (
            max(self.clock.quorum / max(n_rows, 1), self.clock.quorum_share)
            for n_rows in counts
        )
        step_starts, *quorum_times = df.agg(
            percentile_approx(
                expr(f"moment DIV {SECOND}"), step_quantiles, max(10_000, 10 * n_steps)
            ),
            *(
                percentile_approx(self._seconds(source), max(0.0, 1 - fraction))
                for source, fraction in zip(self.sources, quorum_fractions)
            ),
        ).first()
        updated_states = []
        for state, n_rows, seconds in zip(sources, counts, quorum_times):
            # Accumulate small batches until they reach the quorum, then use their earliest time.
            pending_watermark = (
                min(state["unread"], seconds * SECOND) if n_rows else state["unread"]
            )
            if state["n_unread"] + n_rows >= self.clock.quorum:
                updated_states.append(
                    _caught_up_source_state(max(state["reading"], pending_watermark))
                )
            else:
                updated_states.append(
                    state
                    | {
                        "n_unread": state["n_unread"] + n_rows,
                        "unread": pending_watermark,
                    }
                )
        return updated_states, sorted(
            {seconds * SECOND for seconds in (step_starts or [])[1:]}
        )


def _caught_up_source_state(watermark: int) -> dict:
    return {"reading": watermark, "n_unread": 0, "unread": MAX_EVENT_TIME}
