"""Select training rows and feature columns from a labelled table."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from modelyard.datasets import Dataset
from modelyard.functions.numbers import all_finite
from modelyard.functions.sql_text import quote_identifier
from modelyard.operators.rows import deduplicate


def infer_features_and_label(
    df: DataFrame, key: str, label: str
) -> tuple[list[str], str]:
    """Return the features (all columns except the key and label, in table order) and the label."""
    return [column for column in df.columns if column not in (key, label)], label


def keep_first_k_features(
    df: DataFrame, features: Sequence[str], k: int = 4
) -> DataFrame:
    """Drop all feature columns after the first ``k``."""
    return df.drop(*features[k:])


def assemble_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Assemble the given finite columns into a ``features`` vector, in training order."""
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(df)


def is_valid_training_row(dataset: Dataset) -> Column:
    """Check that all features are finite and the label is a valid class or a finite target."""
    if dataset.n_classes is None:
        return all_finite(*dataset.fields)
    return all_finite(*dataset.features) & col(dataset.label).isin(
        *range(dataset.n_classes)
    )


def select_valid_rows(
    df: DataFrame, dataset: Dataset, *extra_cols: Column | str
) -> DataFrame:
    """Select the key, features, label and ``extra_cols`` of valid, deduplicated training rows."""
    valid_df = df.where(is_valid_training_row(dataset)).select(
        dataset.key, *dataset.fields, *extra_cols
    )
    return deduplicate(valid_df, dataset.key) if dataset.has_copies else valid_df


def compute_data_fingerprint(df: DataFrame) -> str:
    """Return a content hash of distinct rows that is independent of row order and partitioning."""
    digest = f"bit_xor(xxhash64({', '.join(map(quote_identifier, df.columns))}))"
    return df.selectExpr(f"concat(count(*), '-', hex(coalesce({digest}, 0L)))").first()[
        0
    ]
