"""Automated serving, monitoring and retraining of the wine model.

Each cycle ingests all available data, then evaluates weeks, and only then serves responses, so
results do not depend on file order or batch size. Event time is driven by the request timestamps.

A week is due ``lateness_days`` after its end, and closes once a quorum of requests is dated shortly
after that, so requests with bad timestamps can neither close a week early nor delay it. It is then
evaluated once, on the feedback dated within it, and a promoted model serves from its due time.
Late rows still count in the week's metrics, but an applied decision is never reverted.
"""

import time
from collections import defaultdict
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    date_diff,
    floor,
    lit,
    struct,
    when,
)

from modelyard.datasets import MIN_ACCURACY, WINE
from modelyard.functions.metrics import count_pairs, metric_accuracy
from modelyard.functions.numbers import all_finite
from modelyard.functions.periods import truncate_to_day, truncate_to_week
from modelyard.functions.versions import INITIAL_VERSION, next_minor_version
from modelyard.model import Model
from modelyard.operators.drift import (
    merge_bin_counts,
    compute_binned_baselines,
    count_bins,
    with_psi,
)
from modelyard.operators.gates import evaluate_holdout_gates
from modelyard.operators.requests import (
    format_responses,
    assign_request_status,
    build_response_schema,
)
from modelyard.operators.retraining import evaluate_challenger
from modelyard.operators.routing import VersionRouter
from modelyard.operators.scoring import decode_class, predict
from modelyard.operators.trees import Forest
from modelyard.plans.prepared import (
    read_labelled_table,
    is_valid_wine_label,
    parse_wine_requests,
)
from modelyard.plans.wine.training import LABELLED_REQUESTS
from modelyard.session import (
    cached,
    run_in_parallel,
    create_local_dataframe,
    resolve_output_dir,
)
from modelyard.sources.inputs import double_columns_ddl, read_table
from modelyard.sources.model_store import ModelStore, open_store, save_model
from modelyard.sources.tables import ShardedTable, Table
from modelyard.streaming.feed import load_or_create_baselines
from modelyard.streaming.runner import TriggerConfig, run_foreach_batch

WEEK = timedelta(weeks=1)
FIRST_MONDAY = date(1970, 1, 5)
MIN_TIMESTAMP = datetime(1970, 1, 1)
MAX_WEEKS_PER_BATCH = 16

INBOX_SCHEMA = (
    f"request_id bigint, received_at timestamp_ntz, is_object boolean, {double_columns_ddl(WINE.features)}, "
    + ", ".join(f"has_{name} boolean" for name in WINE.features)
)
# Request rows populate the features; feedback rows populate the label.
EVENTS_SCHEMA = f"request_id bigint, time timestamp_ntz, {double_columns_ddl(WINE.features)}, label int"
BINS_SCHEMA = "week_start date, feature string, n bigint, counts array<bigint>"
DAYS_SCHEMA = "day date, n_requests bigint, n_reports bigint"
DECISIONS_SCHEMA = (
    "week_start date, model_version string, retrained boolean, current_accuracy double, "
    "candidate_accuracy double, gates_passed boolean, promoted boolean, version_after string"
)
METRICS_SCHEMA = (
    "week_start date, model_version string, n_inputs bigint, n_labelled bigint, "
    "n_left_out bigint, accuracy double"
)
WEEKS_SCHEMA = (
    "week_start date, closed boolean, n_scored bigint, max_psi double, drifted boolean, "
    "model_version string, n_labelled bigint, n_left_out bigint, accuracy double, "
    "retrained boolean, current_accuracy double, candidate_accuracy double, gates_passed boolean, "
    "promoted boolean, version_after string"
)


@dataclass(frozen=True)
class RetrainingPolicy:
    """Settings for when a week is evaluated, which feedback counts and what triggers retraining.

    Feedback counts if its request was received at most ``evidence_days`` before the week began,
    since older traffic is not representative. A week with fewer than ``min_labels`` labels never
    triggers retraining. A week closes once there are ``quorum`` requests in the ``evidence_days``
    after it is due.
    """

    threshold: float = MIN_ACCURACY
    min_labels: int = 30
    lateness_days: int = 3
    evidence_days: int = 28
    quorum: int = 20


def _get_week_start(day: date) -> date:
    return day - timedelta(days=day.weekday())


def _collect_by_week(table: Table) -> dict[date, dict]:
    return {row["week_start"]: row for row in table.read().toArrow().to_pylist()}


class Lifecycle:
    """Manages the lifecycle tables in ``folder`` and runs the ingest, evaluate and serve steps."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        folder: str,
        policy: RetrainingPolicy,
        forest: Forest,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = folder
        self.policy, self.forest = policy, forest
        self.store = ModelStore(spark, folder)
        self.router = VersionRouter(self.store, WINE.model_name)
        self.inbox = Table(spark, f"{folder}/inbox", INBOX_SCHEMA)
        week_number = floor(
            date_diff(truncate_to_day("time"), lit(FIRST_MONDAY)) / WEEK.days
        )
        self.events = ShardedTable(
            spark, f"{folder}/events", EVENTS_SCHEMA, week_number
        )
        self.bins = Table(spark, f"{folder}/weekly_bins", BINS_SCHEMA)
        self.days = Table(spark, f"{folder}/daily_counts", DAYS_SCHEMA)
        self.measures = Table(spark, f"{folder}/measures", METRICS_SCHEMA)
        self.decisions = Table(spark, f"{folder}/decisions", DECISIONS_SCHEMA)
        self.weeks = Table(spark, f"{folder}/weeks", WEEKS_SCHEMA)
        self.responses = Table(
            spark,
            f"{folder}/responses",
            f"{build_response_schema(WINE.features)}, used_version string",
        )
        self.baselines = load_or_create_baselines(
            spark,
            folder,
            lambda: compute_binned_baselines(
                read_labelled_table(spark, data_dir, WINE), WINE.features
            ),
        )

    def take_in(self, pacing: TriggerConfig) -> None:
        """Ingest all available requests and feedback, and update the running counts."""
        raw_requests = pacing.read(self.spark, self.data_dir, "wine_requests")
        feedback = pacing.read(self.spark, self.data_dir, "wine_feedback").where(
            is_valid_wine_label()
        )
        events = parse_wine_requests(raw_requests, "received_at").unionByName(
            feedback, allowMissingColumns=True
        )
        run_foreach_batch(
            events, self._store_batch, self.folder, replace(pacing, every=None)
        )

    def _store_batch(self, batch: DataFrame, batch_id: int) -> None:
        is_request = col("label").isNull()

        def sum_daily_counts(df: DataFrame) -> DataFrame:
            return df.groupBy("day").agg(
                *(F.sum(name).alias(name) for name in ("n_requests", "n_reports"))
            )

        with cached(batch) as cached_batch:
            self.inbox.append(cached_batch.where(is_request), batch_id)
            events = cached_batch.withColumn(
                "time", coalesce("received_at", "reported_at")
            )
            events = events.where(
                col("time").isNotNull() & (~is_request | all_finite(*WINE.features))
            )
            bin_counts = count_bins(
                events.where(is_request), [truncate_to_week("time")], self.baselines
            )
            daily_counts = events.select(
                truncate_to_day("time").alias("day"),
                is_request.cast("long").alias("n_requests"),
                (~is_request).cast("long").alias("n_reports"),
            )
            run_in_parallel(
                self.spark,
                lambda: self.events.append(events, batch_id),
                lambda: self.days.merge(daily_counts, sum_daily_counts, batch_id),
                lambda: self.bins.merge(
                    bin_counts.drop("mean_value"),
                    lambda df: merge_bin_counts(df, ["week_start"]),
                    batch_id,
                ),
            )

    def judge(self) -> None:
        """Make retraining decisions for newly closed weeks and refresh all weekly metrics."""
        daily_counts = self.days.read().collect()
        weeks = sorted(
            {_get_week_start(row["day"]) for row in daily_counts if row["n_requests"]}
        )
        n_inputs = {week: self._count_inputs(week, daily_counts) for week in weeks}
        decisions = _collect_by_week(self.decisions)
        metrics = _collect_by_week(self.measures)
        # A version saved just before an interruption has no decision yet and will be saved again.
        first_version = self._first_version()

        def get_active_version(week: date) -> str:
            promotion_weeks = [
                w for w in decisions if w < week and decisions[w]["promoted"]
            ]
            return (
                decisions[max(promotion_weeks)]["version_after"]
                if promotion_weeks
                else first_version
            )

        def refresh_metrics() -> None:
            """Recompute metrics for weeks whose input count or model version has changed."""
            stale_by_version = defaultdict(list)
            for week in weeks:
                previous = metrics.get(week, {})
                cache_key = (get_active_version(week), n_inputs[week])
                if (
                    previous.get("model_version"),
                    previous.get("n_inputs"),
                ) != cache_key:
                    stale_by_version[cache_key[0]].append(week)
            for version, stale_weeks in stale_by_version.items():
                for week_batch in batched(stale_weeks, MAX_WEEKS_PER_BATCH):
                    metrics.update(self._measure(version, week_batch, n_inputs))

        refresh_metrics()
        for week in weeks:
            if week not in decisions and self._has_closed(week, daily_counts):
                is_current = get_active_version(week) == get_active_version(date.max)
                decisions[week] = self._decide(
                    week, get_active_version(week), metrics[week], is_current
                )
                self.decisions.append_records([decisions[week]])
                if decisions[week]["promoted"]:
                    refresh_metrics()
        self.measures.replace(
            create_local_dataframe(self.spark, metrics.values(), METRICS_SCHEMA)
        )
        self.weeks.replace(self._report(weeks, decisions, metrics))

    def answer(self) -> None:
        """Score the stored request batches that have no responses yet and append the responses."""
        class_names = read_table(self.spark, self.data_dir, "class_names")
        for batch_id in range(self.responses.next_number(), self.inbox.next_number()):
            scored = self.router.predict(self.inbox.read_batch(batch_id), "received_at")
            decoded = decode_class(
                assign_request_status(scored, WINE.features),
                class_names,
                WINE.model_name,
            )
            responses = format_responses(decoded, WINE.features, extra=["used_version"])
            self.responses.append(responses, batch_id)

    def _first_version(self) -> str:
        return self.store.versions(WINE.model_name)[0].model_version

    def _closes_at(self, week: date) -> datetime:
        due_date = week + WEEK + timedelta(days=self.policy.lateness_days)
        return datetime(due_date.year, due_date.month, due_date.day)

    def _has_closed(self, week: date, daily_counts: list) -> bool:
        due_offset = WEEK.days + self.policy.lateness_days
        quorum_window = range(
            due_offset, due_offset + max(self.policy.evidence_days, 1)
        )
        request_counts = (
            row["n_requests"]
            for row in daily_counts
            if (row["day"] - week).days in quorum_window
        )
        return sum(request_counts) >= max(self.policy.quorum, 1)

    def _count_inputs(self, week: date, daily_counts: list) -> int:
        """Count the stored rows that can affect a week's accuracy, to detect stale metrics."""
        return sum(
            row["n_requests"] + row["n_reports"] * (row["day"] >= week)
            for row in daily_counts
            if -self.policy.evidence_days <= (row["day"] - week).days < WEEK.days
        )

    def _evidence(self, weeks: tuple[date, ...]) -> DataFrame:
        """Return the latest label per request and week, with features if the request is recent."""
        week_numbers = [(week - FIRST_MONDAY).days // WEEK.days for week in weeks]
        lookback_weeks = -(-self.policy.evidence_days // WEEK.days)
        labels = (
            self.events.read(week_numbers)
            .where(col("label").isNotNull())
            .groupBy("request_id", truncate_to_week("time"))
            .agg(F.max(struct("time", "label"))["label"].alias("label"))
        )
        request_shards = {
            number - offset
            for number in week_numbers
            for offset in range(lookback_weeks + 1)
        }
        requests = (
            self.events.read(request_shards).where(col("label").isNull()).drop("label")
        )
        days_before = date_diff("week_start", truncate_to_day("time"))
        is_recent = days_before.between(1 - WEEK.days, self.policy.evidence_days)
        features = (when(is_recent, col(name)).alias(name) for name in WINE.features)
        joined = labels.join(requests, "request_id", "left")
        return joined.select("request_id", "week_start", "label", *features)

    def _measure(
        self, version: str, weeks: tuple[date, ...], n_inputs: dict[date, int]
    ) -> dict[date, dict]:
        scored = predict(
            self.store.load(WINE.model_name, version), self._evidence(weeks)
        )
        metrics = scored.groupBy("week_start").agg(
            count_pairs("label").alias("n_labelled"),
            count_if(col("prediction").isNull()).alias("n_left_out"),
            metric_accuracy("label").alias("accuracy"),
        )
        metrics_by_week = {row["week_start"]: row.asDict() for row in metrics.collect()}
        return {
            week: {
                "week_start": week,
                "model_version": version,
                "n_inputs": n_inputs[week],
            }
            | metrics_by_week.get(
                week, {"n_labelled": 0, "n_left_out": 0, "accuracy": None}
            )
            for week in weeks
        }

    def _decide(
        self, week: date, version: str, week_metrics: dict, is_current: bool
    ) -> dict:
        """Retrain on low accuracy, and promote the candidate if it wins and passes the gates.

        A week backfilled after its model version was superseded does not trigger retraining.
        """
        decision = {
            "week_start": week,
            "model_version": version,
            "version_after": version,
        }
        decision |= {"retrained": False, "promoted": False}
        has_enough_labels = week_metrics["n_labelled"] >= max(self.policy.min_labels, 1)
        if (
            not (is_current and has_enough_labels)
            or week_metrics["accuracy"] >= self.policy.threshold
        ):
            return decision
        current_model = self.store.load(WINE.model_name, version)
        with cached(
            self._evidence((week,)).where(all_finite(*WINE.features))
        ) as labelled:
            accuracy = week_metrics["accuracy"]
            result = evaluate_challenger(
                current_model, labelled, LABELLED_REQUESTS, accuracy, self.forest
            )
            decision["retrained"] = True
            decision["current_accuracy"] = result.current_score
            decision["candidate_accuracy"] = result.candidate_score
            if not result.candidate_wins:
                return decision
            scored = predict(result.candidate, result.split.test)
            n_test = result.split.n_test
            gates = evaluate_holdout_gates(
                scored, "label", WINE.n_classes, n_test, self.policy.threshold
            )
            passed = all(gate["passed"] for gate in gates.collect())
        decision["gates_passed"] = decision["promoted"] = passed
        if passed:
            decision["version_after"] = self._promote(result.candidate, version, week)
        return decision

    def _promote(self, candidate: Model, version: str, week: date) -> str:
        timestamped = replace(candidate, saved_at=self._closes_at(week))
        return save_model(
            timestamped, self.store, WINE.model_name, next_minor_version(version)
        ).model_version

    def _report(self, weeks: list[date], decisions: dict, metrics: dict) -> DataFrame:
        drift = (
            with_psi(self.bins.read(), self.baselines)
            .groupBy("week_start")
            .agg(
                F.max("n").alias("n_scored"),
                F.max("psi").alias("max_psi"),
                coalesce(bool_or("drifted"), lit(False)).alias("drifted"),
            )
        )
        drift_by_week = {row["week_start"]: row.asDict() for row in drift.collect()}
        default_decision = {"retrained": False, "promoted": False}
        records = (
            drift_by_week[week]
            | metrics[week]
            | decisions.get(
                week,
                default_decision | {"version_after": metrics[week]["model_version"]},
            )
            | {"closed": week in decisions}
            for week in weeks
        )
        return create_local_dataframe(self.spark, records, WEEKS_SCHEMA)


def model_lifecycle_loop(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store: str | None = None,
    version: str = INITIAL_VERSION,
    policy: RetrainingPolicy = RetrainingPolicy(),
    pacing: TriggerConfig = TriggerConfig(),
    forest: Forest = Forest(),
) -> DataFrame:
    """Serve requests, monitor drift and accuracy, and retrain, validate and promote models.

    Starts from a saved version and keeps its own version history in ``models``. Appends to
    ``responses`` and ``decisions``, and maintains and returns ``weeks``: each week's metrics,
    ``closed`` flag and retraining decision. ``n_left_out`` counts the requests with feedback that
    were too old, unknown or not scorable. The job can resume after any interruption.
    """
    folder = resolve_output_dir(spark, output_dir)
    lifecycle = Lifecycle(spark, data_dir, folder, policy, forest)
    if not lifecycle.store.table.exists():
        initial_model = open_store(spark, data_dir, store).load(
            WINE.model_name, version
        )
        lifecycle.store.save([replace(initial_model, saved_at=MIN_TIMESTAMP)])
    while True:
        lifecycle.take_in(pacing)
        if lifecycle.responses.next_number() < lifecycle.inbox.next_number():
            lifecycle.judge()
            lifecycle.answer()
        if not pacing.every:
            return lifecycle.weeks.read()
        time.sleep(pacing.seconds(spark))
