"""Five-stage pipeline that turns raw documents into packed training sequences.

Quality filtering runs first so that deduplication never picks a low-quality document to represent
a group of near duplicates, and personal data is masked only in the remaining documents. Each stage
writes its output as Parquet to the shared checkpoint directory and the next stage reads it back, so
losing an executor never recomputes an earlier stage.

Every stage treats null text as empty, preserves null ids, has no text length limit, and returns an
empty result for empty input. All stages except the last pass other columns through without reading
them, regardless of their names. Each stage documents how it handles ties and duplicate rows.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from modelyard.llm.corpus import read_corpus_table
from modelyard.llm.decontamination import decontaminate
from modelyard.llm.jaccard import drop_near_duplicates
from modelyard.llm.packing import pack_documents
from modelyard.llm.personal_data import redact_personal_data
from modelyard.llm.quality import filter_by_quality_score, train_quality_model
from modelyard.session import ensure_checkpoint_dir


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on ``docs``, then drop rejected and empty documents.

    Rows with identical text, including duplicate rows, are all kept or all dropped.
    """
    return filter_by_quality_score(docs, train_quality_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest id.

    Null ids sort last, ties on id are broken by a text hash, and duplicate rows collapse to one.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item.

    Rows with identical text, including duplicate rows, are all kept or all dropped.
    """
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data with placeholders and recompute ``n_chars`` if it is present.

    No rows are dropped, and duplicates are masked identically. Overlapping spans share one
    placeholder.
    """
    masked_df = redact_personal_data(docs)
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids of each document chunk and its position in a 4,096-token sequence.

    Empty text yields only the end-of-document token. Every row is packed, including duplicates.
    """
    return pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output."""
    run_dir = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_df.write.parquet(f"{run_dir}/{name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{run_dir}/{name}")
    return docs
