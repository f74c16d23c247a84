"""Model storage with lookup by name and version or by training run ID."""

import hashlib
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import fields, replace
from datetime import UTC, datetime
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    desc_nulls_last,
    expr,
    lit,
    md5,
    raise_error,
    size,
    when,
)

from modelyard.functions.versions import INITIAL_VERSION, Version, version_sort_key
from modelyard.model import (
    MAX_NODES,
    NODE_ARROW_SCHEMA,
    Model,
    ModelTooLarge,
    nodes_to_arrow,
)
from modelyard.session import to_arrow_table, to_struct_type, create_local_dataframe
from modelyard.sources import files
from modelyard.sources.inputs import SCHEMAS, table_path
from modelyard.sources.tables import ADDED, SUCCESS_MARKER, Table

SCHEMA = f"{SCHEMAS['saved_models']}, details map<string,string>, save_number bigint"

# Models in the read-only ``earlier`` table have no save number and sort before all other saves.
SAVE_NUMBER_SQL = "coalesce(save_number, -1L)"


class ModelNotFound(LookupError):
    """Raised when the requested model version or run is not in the store."""


class SavedModelRef(NamedTuple):
    """A reference to a saved model, with its node count."""

    model_version: str | None
    saved_at: datetime
    run_id: str
    save_number: int
    n_nodes: int


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def new_run_id() -> str:
    return uuid.uuid4().hex


class ModelStore:
    """A store backed by ``<root>/models`` and an optional read-only table of earlier models.

    Saves are append-only. For each name and version, the latest save takes precedence.
    """

    def __init__(
        self, spark: SparkSession, root: str | None, earlier: str | None = None
    ):
        self.spark = spark
        self.table = Table(spark, f"{root}/models", SCHEMA) if root else None
        self.earlier = earlier

    def rows(self) -> DataFrame:
        """Return all saved model records, re-reading storage on each call."""
        if self.earlier is None:
            return self.table.read()
        earlier_models = self.spark.read.schema(SCHEMA).parquet(self.earlier)
        if self.table is None or not self.table.exists():
            return earlier_models
        return earlier_models.unionByName(self.table.read())

    def catalogue(self, condition: Column) -> DataFrame:
        """Return the latest record matching ``condition`` per model version, with no size limit."""
        keys = ["model_name", "model_version"]
        df = self.rows().where(condition)
        df = df.withColumn("save", expr(f"struct({SAVE_NUMBER_SQL} AS number, run_id)"))
        latest_saves = df.groupBy(keys).agg(F.max("save").alias("save"))
        return df.join(latest_saves, [*keys, "save"], "left_semi").drop("save")

    def save(self, models: Iterable[Model]) -> list[Model]:
        """Save models in a single commit. Unversioned models can only be loaded by run ID."""
        saved = [_with_run_id_and_timestamp(model) for model in models]
        self.table.append_records(_models_to_arrow(saved, self.table.next_number()))
        return saved

    def claim(self, model: Model, previous: str | None) -> Model | None:
        """Save ``model`` as the successor of version ``previous``, or return None if one exists.

        The commit is atomic and its path is derived from the previous version, so exactly one
        concurrent writer succeeds and a crashed writer never blocks the others.
        """
        saved = _with_run_id_and_timestamp(model)
        arrow_table = _models_to_arrow([saved], self.table.next_number() - 1)
        commit_id = hashlib.md5(f"{previous} {saved.model_name}".encode()).hexdigest()
        commit_dir = f"{self.table.path}/{0:012d}-{ADDED}-{commit_id}"
        contents = {
            "part-0.parquet": files.to_parquet_bytes(arrow_table),
            SUCCESS_MARKER: b"",
        }
        return (
            saved
            if files.create_folder_atomically(self.spark, commit_dir, contents)
            else None
        )

    def save_table(self, models: DataFrame) -> None:
        """Save any number of named and versioned models that were fitted on the executors."""
        empty_df = create_local_dataframe(self.spark, [], SCHEMA)
        metadata_columns = {
            "run_id": md5(
                concat_ws(" ", lit(new_run_id()), "model_version", "model_name")
            ),
            "saved_at": coalesce(
                "saved_at", lit(utc_now().isoformat()).cast("timestamp_ntz")
            ),
            "save_number": lit(self.table.next_number()).cast("bigint"),
        }
        self.table.append(
            empty_df.unionByName(models, allowMissingColumns=True).withColumns(
                metadata_columns
            )
        )

    def find(
        self, name: str, version: str | None = None, also: Column | bool = True
    ) -> Model | None:
        """Return the given version (default: highest) that matches the ``also`` filter, or None."""
        condition = _is_version_of(name) & also
        if version is not None:
            condition &= col("model_version") == version
        return self._newest(condition)

    def load(self, name: str, version: str | None = None) -> Model:
        model = self.find(name, version)
        if model is None:
            raise ModelNotFound(
                f"The store has no {version or 'version'} of the model {name!r}."
            )
        return model

    def load_run(self, run_id: str) -> Model:
        model = self._newest(col("run_id") == run_id)
        if model is None:
            raise ModelNotFound(f"The store has no model from the run {run_id!r}.")
        return model

    def versions(self, name: str) -> list[SavedModelRef]:
        """List each version's latest save in ascending version order, without loading models."""
        ref_struct = expr(
            f"struct({SAVE_NUMBER_SQL} AS save_number, run_id, saved_at, {_N_NODES_SQL})"
        )
        latest_saves = (
            self.rows()
            .where(_is_version_of(name))
            .groupBy("model_version")
            .agg(F.max(ref_struct).alias("s"))
        )
        refs = (
            SavedModelRef(**row)
            for row in latest_saves.select("model_version", "s.*").toArrow().to_pylist()
        )
        return sorted(refs, key=lambda ref: Version.parse(ref.model_version))

    def run_ids(self, name: str) -> dict[str, str]:
        """Map each version of a model to its run ID."""
        return {ref.model_version: ref.run_id for ref in self.versions(name)}

    def load_versions(self, name: str) -> list[Model]:
        """Load all versions of a model in ascending order, subject to the total node limit."""
        return self.load_saves(name, self.versions(name))

    def load_saves(self, name: str, refs: Sequence[SavedModelRef]) -> list[Model]:
        """Load the referenced models in the given order, checking their total size first."""
        if sum(ref.n_nodes for ref in refs) > MAX_NODES:
            raise ModelTooLarge(
                f"With over {MAX_NODES} nodes in all, this is too large to load."
            )
        if not refs:
            return []
        keys = [f"{ref.save_number} {ref.model_version}" for ref in refs]
        df = self.rows().where(
            _is_version_of(name) & col("run_id").isin([ref.run_id for ref in refs])
        )
        key = concat_ws(" ", expr(SAVE_NUMBER_SQL), "model_version")
        models = {
            model.model_version: model
            for model in _rows_to_models(df.where(key.isin(keys)))
        }
        return [models[ref.model_version] for ref in refs]

    def _newest(self, condition: Column) -> Model | None:
        sort_order = (
            version_sort_key("model_version").desc(),
            desc_nulls_last("save_number"),
        )
        size_error = raise_error(
            f"With over {MAX_NODES} nodes, this model is too large to load."
        )
        nodes = when(size("nodes") > MAX_NODES, size_error).otherwise(col("nodes"))
        latest = self.rows().where(condition).orderBy(*sort_order).limit(1)
        return next(iter(_rows_to_models(latest.withColumn("nodes", nodes))), None)


_N_NODES_SQL = "coalesce(size(nodes.tree), 0) AS n_nodes"


def _with_run_id_and_timestamp(model: Model) -> Model:
    if model.model_version is not None:
        Version.parse(model.model_version)
    return replace(
        model, run_id=model.run_id or new_run_id(), saved_at=model.saved_at or utc_now()
    )


def _models_to_arrow(models: Sequence[Model], save_number: int) -> pa.Table:
    records = (
        {field.name: getattr(model, field.name) for field in fields(Model)}
        | {
            "nodes": None,
            "details": list(model.details.items()),
            "save_number": save_number,
        }
        for model in models
    )
    nodes = pa.chunked_array(
        map(_nodes_to_list_array, models), pa.list_(pa.struct(NODE_ARROW_SCHEMA))
    )
    arrow_table = to_arrow_table(records, to_struct_type(SCHEMA))
    return arrow_table.drop_columns("nodes").append_column("nodes", nodes)


def _nodes_to_list_array(model: Model) -> pa.ListArray:
    nodes = pa.StructArray.from_arrays(
        [column.combine_chunks() for column in model.nodes.columns],
        fields=list(NODE_ARROW_SCHEMA),
    )
    return pa.ListArray.from_arrays([0, len(nodes)], nodes)


def _rows_to_models(df: DataFrame) -> list[Model]:
    arrow_table = df.drop("save_number").toArrow()
    models = []
    for record, nodes in zip(
        arrow_table.drop_columns("nodes").to_pylist(), arrow_table["nodes"]
    ):
        node_table = (
            pa.Table.from_struct_array(nodes.values)
            if nodes.is_valid
            else nodes_to_arrow()
        )
        details = dict(record.pop("details") or ())
        models.append(
            Model(**record, nodes=node_table.cast(NODE_ARROW_SCHEMA), details=details)
        )
    return models


def _is_version_of(name: str) -> Column:
    return (col("model_name") == name) & col("model_version").isNotNull()


def open_store(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> ModelStore:
    """Open the model store at ``store``, defaulting to the read-only ``saved_models`` table."""
    if store:
        return ModelStore(spark, store)
    return ModelStore(spark, None, table_path(data_dir, "saved_models"))


def save_model(
    model: Model, store: ModelStore, name: str, version: str = INITIAL_VERSION
) -> Model:
    """Publish a model under a name and version, superseding any previous save of that version."""
    return store.save([replace(model, model_name=name, model_version=version)])[0]
