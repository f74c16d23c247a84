"""Score DataFrames with models. No function here shuffles the rows that it scores.

Each model selects its input columns by feature name. A row with a null, NaN or infinite feature
gets null outputs; nothing is imputed. Linear models are evaluated as Spark expressions, and tree
ensembles run on Arrow batches.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, get, lit, posexplode, try_divide

from modelyard.functions.numbers import finite_or_null_sql, all_finite_sql
from modelyard.functions.sql_text import array_sql, double_literal, quote_identifier
from modelyard.model import LINEAR, Model
from modelyard.sources.model_store import ModelStore, SavedModelRef


def linear_prediction_sql(model: Model) -> str:
    feature_cols = [quote_identifier(name) for name in model.feature_names]
    terms = (
        f" + {double_literal(c)} * {name}"
        for c, name in zip(model.coefficients, feature_cols)
    )
    return f"IF({all_finite_sql(*feature_cols)}, {double_literal(model.intercept)}{''.join(terms)}, NULL)"


def _collect_feature_names(models: Sequence[Model]) -> list[str]:
    return list(dict.fromkeys(name for model in models for name in model.feature_names))


def classify(models: Sequence[Model], model_index: Column | None = None) -> Column:
    """Return a struct of ``prediction`` and ``probabilities`` from the model at ``model_index``.

    Each row is scored only by its selected model. A null index gives null outputs.
    """
    feature_names = _collect_feature_names(models)
    ensembles = [
        (m.ensemble, [feature_names.index(name) for name in m.feature_names])
        for m in models
    ]

    @arrow_udf("prediction int, probabilities array<double>")
    def score_batch(*arrays: pa.Array) -> pa.Array:
        model_indices, *columns = (
            array.to_numpy(zero_copy_only=False) for array in arrays
        )
        result_indices = np.full(len(model_indices), -1)
        results, n_scored = [], 0
        for index, (ensemble, feature_indices) in enumerate(ensembles):
            masks = [
                model_indices == index,
                *(np.isfinite(columns[i]) for i in feature_indices),
            ]
            row_indices = np.flatnonzero(np.logical_and.reduce(masks))
            classes, probs = ensemble.classify(
                [columns[i][row_indices] for i in feature_indices]
            )
            offsets = pa.array(
                np.arange(len(row_indices) + 1) * probs.shape[1], pa.int32()
            )
            prob_lists = pa.ListArray.from_arrays(offsets, probs.ravel())
            results.append((classes.astype(np.int32), prob_lists))
            result_indices[row_indices] = np.arange(
                n_scored, n_scored + len(row_indices)
            )
            n_scored += len(row_indices)
        take_indices = pa.array(result_indices, mask=result_indices < 0)
        predictions = pa.array(np.concatenate([classes for classes, _ in results]))
        probabilities = pa.concat_arrays([probs for _, probs in results])
        return pa.StructArray.from_arrays(
            [predictions.take(take_indices), probabilities.take(take_indices)],
            names=["prediction", "probabilities"],
        )

    if not models:
        return lit(None).cast(score_batch.returnType)
    feature_cols = (expr(f"double({quote_identifier(name)})") for name in feature_names)
    return score_batch(lit(0) if model_index is None else model_index, *feature_cols)


def predict(model: Model, df: DataFrame) -> DataFrame:
    """Add ``prediction``: a regression value, or the most probable class (the lowest on ties)."""
    if model.algorithm == LINEAR:
        return df.withColumn("prediction", expr(linear_prediction_sql(model)))
    return df.withColumn("prediction", classify([model])["prediction"])


def predict_proba(model: Model, df: DataFrame) -> DataFrame:
    """Add ``prediction`` and ``probabilities``, which has one element per class, in class order."""
    return _with_scores(df, classify([model]))


def predict_routed(
    models: Sequence[Model], model_index: Column, df: DataFrame
) -> DataFrame:
    """Score each row with the classifier at ``model_index``, and record it in ``used_version``."""
    versions = lit([model.model_version for model in models]).cast("array<string>")
    routed_df = df.withColumn("used_version", get(versions, model_index))
    return _with_scores(routed_df, classify(models, model_index))


def model_index_as_of(model_refs: Sequence[SavedModelRef], time_col: str) -> Column:
    """Return the index of the most recently saved model as of ``time_col``.

    ``model_refs`` must be in ascending version order. Ties resolve to the higher version.
    """
    newest_first = sorted(
        ((ref.saved_at, index) for index, ref in enumerate(model_refs)), reverse=True
    )
    cases = (
        f"WHEN {quote_identifier(time_col)} >= TIMESTAMP_NTZ '{saved_at.isoformat()}' THEN {index}"
        for saved_at, index in newest_first
    )
    return expr(f"CASE {' '.join(cases)} END" if model_refs else "int(NULL)")


def _with_scores(df: DataFrame, scores: Column) -> DataFrame:
    return df.withColumn("_scores", scores).select(*df.columns, "_scores.*")


def predicted_classes_array(models: Sequence[Model]) -> Column:
    """Return an array of the class predicted by each classifier."""
    return F.array(*(classify([model])["prediction"] for model in models))


def predict_per_model(
    models: Sequence[Model], df: DataFrame, *keep_columns: str
) -> DataFrame:
    """Return ``keep_columns``, ``model_number`` and ``prediction`` for each input row and model.

    The models must be either all linear or all classifiers.
    """
    if all(model.algorithm == LINEAR for model in models):
        return _predict_per_linear_model(models, df, keep_columns)
    scored_df = df.select(
        *keep_columns, predicted_classes_array(models).alias("predictions")
    )
    return scored_df.select(
        *keep_columns, posexplode("predictions").alias("model_number", "prediction")
    )


def _predict_per_linear_model(
    models: Sequence[Model], df: DataFrame, keep_columns: Sequence[str]
) -> DataFrame:
    """Score all models with one shared expression that takes their weights as data.

    One expression per model would quickly exceed the JIT compiler's method size limit.
    """
    feature_names = _collect_feature_names(models)

    def build_weights_sql(model: Model) -> str:
        coefficients = dict(zip(model.feature_names, model.coefficients))
        return array_sql(
            map(
                double_literal, (model.intercept, *map(coefficients.get, feature_names))
            )
        )

    weight_matrix = (
        f"CAST({array_sql(map(build_weights_sql, models))} AS ARRAY<ARRAY<DOUBLE>>)"
    )
    exploded_df = df.selectExpr(
        "*", f"posexplode({weight_matrix}) AS (model_number, _weights)"
    )
    return exploded_df.select(
        *keep_columns, "model_number", weighted_sum(feature_names).alias("prediction")
    )


def weighted_sum(features: Sequence[str]) -> Column:
    """Compute a linear prediction from the ``_weights`` array column.

    The array holds the intercept followed by one weight per feature, null if the feature is unused.
    """
    terms = (
        f" + IF(_weights[{i}] IS NULL, 0D, _weights[{i}] * {finite_or_null_sql(quote_identifier(name))})"
        for i, name in enumerate(features, 1)
    )
    return expr(f"_weights[0]{''.join(terms)}")


def lookup_model_version(models: Sequence[Model]) -> Column:
    """Look up the ``model_version`` for each row's ``model_number``."""
    versions = lit([model.model_version for model in models]).cast("array<string>")
    return get(versions, "model_number").alias("model_version")


def class_probability_columns(n_classes: int) -> list[Column]:
    """Expand ``probabilities`` into the columns ``p0``, ``p1`` and so on."""
    return [
        expr(f"get(probabilities, {index}) AS p{index}") for index in range(n_classes)
    ]


def score_with_saved_model(
    df: DataFrame,
    store: ModelStore,
    name: str | None = None,
    version: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Score with a model loaded by name and version or by run ID, and add its lineage columns."""
    model = store.load_run(run_id) if run_id else store.load(name, version)
    scored_df = (
        predict(model, df) if model.algorithm == LINEAR else predict_proba(model, df)
    )
    lineage = {"model_version": model.model_version, "run_id": model.run_id}
    return scored_df.withColumns(
        {name: lit(value).cast("string") for name, value in lineage.items()}
    )


def decode_class(
    scored_df: DataFrame, class_names_df: DataFrame, model_name: str
) -> DataFrame:
    """Add ``predicted_class``, the class name for ``prediction``, or null if it has none."""
    lookup_df = class_names_df.where(col("model_name") == model_name).selectExpr(
        "class_index AS prediction", "class_name AS predicted_class"
    )
    return scored_df.join(lookup_df, "prediction", "left").select(
        *scored_df.columns, "predicted_class"
    )


def compute_boosting_curves(
    models: Sequence[Model], df: DataFrame, label: str
) -> DataFrame:
    """Compute each boosted model's accuracy and log loss after every tree, in a single pass.

    ``df`` must have finite features and labels of 0 or 1. Tasks pre-aggregate each batch, so the
    shuffle carries one record per batch, model and tree rather than one per row, model and tree.
    """
    feature_names = _collect_feature_names(models)
    ensembles = [(model.ensemble, model.feature_names) for model in models]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_positive = batch.column(label).to_numpy() == 1
            sign = np.where(is_positive, -1.0, 1.0)
            for model_index, (ensemble, features) in enumerate(ensembles):
                correct_counts, losses = [], []
                for margins in ensemble.running_totals(
                    [batch.column(f).to_numpy() for f in features]
                ):
                    correct_counts.append(
                        np.count_nonzero((margins[:, 0] > 0) == is_positive)
                    )
                    losses.append(np.logaddexp(0.0, sign * margins[:, 0]).sum())
                yield pa.record_batch(
                    {
                        "model_number": np.full(
                            len(losses), model_index, dtype=np.int32
                        ),
                        "n_trees": np.arange(1, len(losses) + 1, dtype=np.int32),
                        "n": np.full(len(losses), batch.num_rows),
                        "n_correct": correct_counts,
                        "loss": losses,
                    }
                )

    schema = "model_number int, n_trees int, n bigint, n_correct bigint, loss double"
    return (
        df.select(label, *feature_names)
        .mapInArrow(aggregate_batches, schema)
        .groupBy("model_number", "n_trees")
        .agg(
            F.sum("n").alias("n"),
            try_divide(F.sum("n_correct"), F.sum("n")).alias("accuracy"),
            try_divide(F.sum("loss"), F.sum("n")).alias("log_loss"),
        )
    )
