"""DataFrame utilities for document tables. None of them run Python on the executors."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    lit,
    regexp_count,
    regexp_extract_all,
    struct,
    transform,
    translate,
    xxhash64,
)

from modelyard.functions.sql_text import quote_identifier
from modelyard.operators.rows import broadcast_if_small
from modelyard.session import resolve_output_dir
from modelyard.sources.inputs import table_path

# Matches ASCII letters and digits, and any non-ASCII character.
WORD_CHAR_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def split_normalized_words(text: Column) -> Column:
    """Split text into words on non-alphanumeric ASCII characters, lowercasing only A-Z."""
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowercased, lit(f"{WORD_CHAR_PATTERN}+"), 0)


def count_normalized_words(text: Column) -> Column:
    return regexp_count(text, lit(f"{WORD_CHAR_PATTERN}+")).cast("long")


def row_key() -> Column:
    """Build a composite key from ``doc_id`` and the text hash.

    The hash distinguishes rows with null or duplicate ids; the id avoids skew from duplicate texts.
    """
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("row_key")


def row_as_struct(docs_df: DataFrame) -> Column:
    """Pack all columns into a ``doc`` struct to avoid name collisions with intermediate columns."""
    return struct(*(col(quote_identifier(name)) for name in docs_df.columns)).alias(
        "doc"
    )


def columns_with_text(docs_df: DataFrame, text: Column) -> list[Column]:
    """Unpack the columns of ``docs_df`` from the ``doc`` struct, replacing the ``text`` column."""
    return [
        (text if name == "text" else col("doc")[name]).alias(name)
        for name in docs_df.columns
    ]


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)`` without Catalyst re-evaluating ``value`` in each nested lambda."""
    return transform(array(value), func)[0]


def array_or_empty(values: Column | str) -> Column:
    return coalesce(values, array())


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new subdirectory of the shared directory and read it back.

    A checkpoint would retain Catalyst's size estimate, which quickly grows to millions of digits
    in iterative joins.
    """
    path = resolve_output_dir(df.sparkSession)
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_on_row_key(
    docs_df: DataFrame, lookup_df: DataFrame, *columns: Column | str
) -> DataFrame:
    """Select ``columns`` from ``docs_df`` and left join ``lookup_df`` on ``row_key``."""
    return docs_df.select(row_key(), *columns).join(
        broadcast_if_small(lookup_df), "row_key", "left"
    )


def is_in_fold(modulus: int, remainder: int) -> Column:
    """Check ``crc32(str(doc_id)) % modulus == remainder``. Returns false for null ids."""
    crc = crc32(col("doc_id").cast("string").cast("binary"))
    return coalesce(crc % modulus == remainder, lit(False))
