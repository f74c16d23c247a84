"""Jobs that apply one operator to the full tables in a directory and report on every document.

Lists are output as delimited strings or SHA-256 digests, so that two runs are easy to compare.
"""

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    count,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
    try_sum,
    when,
)

from modelyard.llm.corpus import is_in_fold, read_corpus_table, materialize
from modelyard.llm.decontamination import find_contamination
from modelyard.llm.jaccard import SimilarityConfig, group_near_duplicates
from modelyard.llm.language_model import (
    encode_texts,
    log10_probability,
    train_language_model,
)
from modelyard.llm.licenses import scan_licenses
from modelyard.llm.packing import chunk_documents, assign_chunks_to_sequences
from modelyard.llm.personal_data import PII_KINDS, find_personal_data
from modelyard.llm.quality import score_quality, train_quality_model
from modelyard.llm.substrings import SubstringDedupConfig, find_repeated_passages
from modelyard.llm.toxicity import score_toxicity, train_toxicity_model
from modelyard.llm.vector_codes import compress_vectors
from modelyard.llm.word_counts import UnigramModel, count_words
from modelyard.operators.rows import join_skewed_lookup


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _sha256_digest(strings: Column) -> Column:
    return sha2(array_join(strings, ","), 256)


def _array_size(values: Column | str) -> Column:
    return size(values).cast("long")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word count within benchmark 10-grams, and the matching items."""
    benchmark_df = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(_read_documents(spark, data_dir), benchmark_df).select(
        "doc_id",
        "n_words",
        _array_size("hit_words").alias("n_hit"),
        _array_size("items").alias("n_items"),
        _sha256_digest(sort_array(col("items").cast("array<string>"))).alias(
            "items_sha256"
        ),
        (size("hit_words") > 0).alias("contaminated"),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document: seed span counts by kind and all spans as kind:start:end."""

    def format_spans(spans: Column) -> Column:
        return transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )

    seed_spans = F.filter("spans", lambda span: span["seed"])

    def count_seeds(kind: str) -> Column:
        return _array_size(
            F.filter(seed_spans, lambda span: span["kind"] == kind)
        ).alias(f"n_{kind}")

    return find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_seeds, PII_KINDS),
        _sha256_digest(format_spans(seed_spans)).alias("base_sha256"),
        array_join(format_spans(col("spans")), ",").alias("spans"),
        (_array_size("spans") - _array_size(seed_spans)).alias("n_discovered"),
    )


def language_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's log10 probability under the attention model and a unigram baseline.

    Both models are trained on six of seven folds, and ``held_out`` marks the remaining fold.
    """
    docs = _read_documents(spark, data_dir)
    is_held_out = is_in_fold(7, 2)
    counts = count_words(docs.where(~is_held_out))
    baseline = UnigramModel(counts)
    encoded = encode_texts(docs, baseline=baseline)
    score = log10_probability(
        encoded, train_language_model(encoded.where(~is_held_out))
    )
    return baseline.scores(encoded.table, score.alias("score")).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(counts.n_tokens).cast("long").alias("train_tokens"),
        col("log10_probability").alias("base_score"),
        "score",
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality score and whether to keep it. No labels are read."""
    docs = _read_documents(spark, data_dir)
    return score_quality(docs, train_quality_model(docs))


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document chunk's checksum and position in the packed 4,096-token sequences."""
    chunks_df = chunk_documents(_read_documents(spark, data_dir))
    return assign_chunks_to_sequences(
        chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity. One of five folds is ``held_out``; its labels are unused."""
    docs = _read_documents(spark, data_dir)
    is_held_out = is_in_fold(5, 0)
    labels_df = read_corpus_table(spark, data_dir, "labels").where(~is_held_out)
    return score_toxicity(docs, train_toxicity_model(docs, labels_df)).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses detected in each document, and where the binding rules match."""

    def format_labels(detections: Column) -> Column:
        return array_join(sort_array(array_distinct(detections["label"])), ",")

    binding_detections = F.filter("detections", lambda detection: detection["binding"])
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _array_size(binding_detections).alias("n_base"),
        array_min(binding_detections["start"]).alias("first_word"),
        array_max(binding_detections["start"]).alias("last_word"),
        format_labels(binding_detections).alias("base_labels"),
        format_labels(col("detections")).alias("labels"),
        "score",
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 85% on four-word shingles."""
    return group_near_duplicates(
        _read_documents(spark, data_dir), SimilarityConfig(n_words=4, percent=85)
    )


def vector_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each embedding's quantized code, its error and the total error for its label.

    A code is eight indices into codebooks of 16 entries. Null labels form their own group. A
    label's total error is null if it overflows a long.
    """
    compressed = compress_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), keep=["label"]
    )
    codes_df = materialize(compressed.codes)
    label_error = when(count("error") == count("*"), try_sum("error")).alias(
        "label_error"
    )
    hex_codes = transform("code", lambda entry: lpad(F.hex(entry), 2, "0"))
    codebooks_csv = ",".join(map(str, compressed.codebooks.ravel()))
    return join_skewed_lookup(
        codes_df, codes_df.groupBy("label").agg(label_error), ["label"]
    ).select(
        "vec_id",
        lower(array_join(hex_codes, "")).alias("code"),
        "error",
        "label_error",
        lit(sha256(codebooks_csv.encode()).hexdigest()).alias("codebooks_sha256"),
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document lie in a 20-gram seen earlier in the corpus."""
    deduped_df = find_repeated_passages(
        _read_documents(spark, data_dir), SubstringDedupConfig(window_words=20)
    )
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", sha2("kept", 256).alias("kept_sha256")
    )
