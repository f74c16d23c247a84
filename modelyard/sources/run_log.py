"""Training run logging. Uses the ``tracking_log`` input schema so the same jobs can read both."""

import threading
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from modelyard.model import Model
from modelyard.sources.inputs import SCHEMAS, read_table
from modelyard.sources.model_store import ModelStore, new_run_id, utc_now
from modelyard.sources.tables import Table

TRACKING_TABLE_NAME = "tracking_log"
FINISHED = "FINISHED"
FAILED = "FAILED"
RUNNING = "RUNNING"
ENTRIES_PER_COMMIT = 1_000_000


@dataclass(frozen=True)
class Run:
    """A training run with its parameters and, once finished, its model and metrics."""

    params: Mapping[str, Any]
    model: Model | None = None
    metrics: Mapping[str, float | None] = field(default_factory=dict)
    run_id: str = field(default_factory=new_run_id)


class RunLog:
    """Logs an experiment's runs to ``<root>/tracking_log`` and its models to ``<root>/models``.

    The experiment is created implicitly by its first run. The log is append-only.
    """

    def __init__(self, spark: SparkSession, root: str, experiment: str):
        self.experiment = experiment
        self.table = _entries_table(spark, root)
        self.models = ModelStore(spark, root)
        self._writing = threading.Lock()

    def entries(self) -> DataFrame:
        return self.table.read().where(col("experiment") == self.experiment)

    def start(self, runs: Iterable[Run]) -> None:
        entries = []
        for run in runs:
            entries.append(_build_entry(run, "start"))
            entries += [
                _build_entry(run, "param", name, str(value))
                for name, value in run.params.items()
            ]
        self._add(entries)

    def finish(self, runs: Iterable[Run]) -> None:
        """Log runs as finished, saving their models first so a finished run is always loadable."""
        runs = list(runs)
        with self._writing:
            self.models.save(replace(run.model, run_id=run.run_id) for run in runs)
        entries = []
        for run in runs:
            entries += [
                _build_entry(run, "metric", name, value=value)
                for name, value in run.metrics.items()
            ]
            entries.append(_build_entry(run, "model", text=self.models.table.path))
            entries.append(_build_entry(run, "end", text=FINISHED))
        self._add(entries)

    def fail(self, runs: Iterable[Run]) -> None:
        self._add([_build_entry(run, "end", text=FAILED) for run in runs])

    def _add(self, entries: list[dict[str, Any]]) -> None:
        with self._writing:
            common_fields = {"experiment": self.experiment, "logged_at": utc_now()}
            first_id = self.table.next_number() * ENTRIES_PER_COMMIT
            self.table.append_records(
                entry | common_fields | {"entry_id": entry_id}
                for entry_id, entry in enumerate(entries, first_id)
            )


def _entries_table(spark: SparkSession, root: str) -> Table:
    return Table(spark, f"{root}/{TRACKING_TABLE_NAME}", SCHEMAS[TRACKING_TABLE_NAME])


def _build_entry(
    run: Run,
    kind: str,
    name: str | None = None,
    text: str | None = None,
    value: float | None = None,
) -> dict[str, Any]:
    return {
        "run_id": run.run_id,
        "kind": kind,
        "entry_name": name,
        "text_value": text,
        "metric_value": value,
    }


def read_run_log(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Read the run log under ``store``, defaulting to the ``tracking_log`` input table."""
    return (
        _entries_table(spark, store).read()
        if store
        else read_table(spark, data_dir, TRACKING_TABLE_NAME)
    )


def log_runs(
    spark: SparkSession, runs: Iterable[Run], root: str, experiment: str
) -> None:
    """Log completed training runs with their parameters, metrics and models."""
    runs = list(runs)
    log = RunLog(spark, root, experiment)
    log.start(runs)
    log.finish(runs)
