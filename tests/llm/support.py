"""Test helpers for small document DataFrames. All texts, names and numbers are synthetic."""

import random
import re
import string
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession

from modelyard.session import create_local_dataframe

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Extra columns whose names collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "doc",
    "row_key",
    "words",
    "score",
    "start",
    "size",
    "hit_words",
    "cuts",
    "a.b",
)
SCHEMA = "doc_id bigint, text string, " + ", ".join(
    f"`{name}` string" for name in CONFLICTING_COLUMNS
)


def make_documents_df(
    spark: SparkSession, rows: Iterable[str | None | tuple]
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` pairs or plain texts, which use their index as ID."""
    pairs = (row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows))
    extra_cols = dict.fromkeys(CONFLICTING_COLUMNS, "mine")
    records = ({"doc_id": doc_id, "text": text} | extra_cols for doc_id, text in pairs)
    return create_local_dataframe(spark, records, SCHEMA).repartition(3)


def generate_text(seed: int, n_words: int, vocabulary: int = 5_000) -> str:
    rng = random.Random(seed)
    word_ids = (rng.randrange(vocabulary) for _ in range(n_words))
    return " ".join(
        "w" + str(word_id).translate(str.maketrans("0123456789", "aeioubdklm"))
        for word_id in word_ids
    )


def make_edge_case_rows(text: str) -> list[tuple]:
    """Return null, empty and very long texts, plus ``text`` with null, duplicate and shared IDs."""
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\n"),
        (-4, f"{generate_text(99, 60_000)} {text}"),
        (None, text),
        (None, None),
        (-5, text),
        (-5, text),
        (-5, "Ünïcode 😀 İ ΣΑΣ"),
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(ASCII_LOWERCASE_TABLE),
    )


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )


def collect_id_text_pairs(docs_df: DataFrame) -> list[tuple]:
    return sort_rows(tuple(row) for row in docs_df.select("doc_id", "text").collect())


def sort_rows(rows: Iterable) -> list:
    return sorted(rows, key=repr)


def assert_preserves_columns(result_df: DataFrame) -> None:
    assert result_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert {tuple(row)[2:] for row in result_df.collect()} <= {
        ("mine",) * len(CONFLICTING_COLUMNS)
    }


def assert_no_python_udfs(result_df: DataFrame) -> None:
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow", plan)


def run_duckdb_query(data_dir: str, query: str):
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "labels"):
        connection.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    return connection.sql(query).to_arrow_table()
