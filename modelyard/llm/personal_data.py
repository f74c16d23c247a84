"""Detect personal data (PII) by bootstrapping from validated regex matches.

Addresses and numbers that pass strict format validation are the seeds. Their surrounding words
become context patterns, such as "call us _". Patterns and identifiers form a bipartite graph over
which confidence is propagated iteratively: a pattern is trusted if nearly all its identifiers are
of one kind, and an identifier is trusted if it occurs in trusted patterns. This finds PII that
format validation misses, such as local phone numbers. Only built-in Spark functions are used.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    forall,
    inline,
    left,
    length,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    upper,
    when,
    xxhash64,
)

from modelyard.llm.corpus import (
    join_on_row_key,
    evaluate_once,
    array_or_empty,
    row_key,
    row_as_struct,
    columns_with_text,
)
from modelyard.operators.rows import join_skewed_lookup
from modelyard.session import checkpoint_dataframe

# The possessive quantifiers and start-of-match guards do not change what matches. They keep the
# search linear and prevent stack overflows on very long runs of letters or digits.
SEED_REGEXES = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
PII_KINDS = tuple(SEED_REGEXES)

# Candidates are identifier-like strings: alphanumerics with inner separators, or digit groups.
CANDIDATE_KIND = "candidate"
CANDIDATE_REGEX = (
    r"(?<![\p{L}\w.@/+(-])(?=[\w.@/+(-]*?[0-9@])[+(]?\w++"
    r"(?:(?:[.@/+:-]|\) ?(?=[0-9])|(?<=[0-9]) \(?(?=[0-9]))\w++)*+"
)
CONTEXT_CHARACTERS = 64


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings that control confidence propagation.

    A pattern's confidence for a kind is the summed confidence of its distinct identifiers of that
    kind, divided by its distinct identifier count plus the smoothing term ``doubt``. A pattern
    therefore needs several distinct seeds, and duplicate texts add no evidence. It is trusted once
    its confidence reaches ``threshold``. Identifiers it finds enter the next round with its
    confidence multiplied by ``decay``. At most ``rounds`` rounds are run.
    """

    rounds: int = 3
    threshold: float = 0.7
    doubt: float = 2.0
    decay: float = 0.95


def _passes_luhn(digits: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (1 + index % 2)
        return when(value > 9, value - 9).otherwise(value)

    terms = transform(split(reverse(digits), ""), luhn_term)
    return aggregate(terms, lit(0), lambda total, value: total + value) % 10 == 0


def _is_valid(kind: Column, value: Column) -> Column:
    digits = regexp_replace(value, "[^0-9]+", "")
    n_digits = length(digits)
    is_valid_ip = forall(
        split(value, r"\."), lambda octet: octet.try_cast("double") <= 255
    )
    return (
        when(kind == "email", True)
        .when(kind == "ip", is_valid_ip)
        .when(kind == "card", when(n_digits.between(16, 19), _passes_luhn(digits)))
        .when(kind == "phone", n_digits.between(8, 15))
        .otherwise((length(value) >= 6) & ((n_digits >= 4) | value.contains("@")))
    )


def _build_context_patterns(before: Column, after: Column) -> Column:
    """Build a mention's context patterns: one word before, two before, and one on each side."""
    left_words = regexp_extract_all(lower(before), lit(r"\p{L}+"), 0)
    prev_word, second_prev_word = (
        try_element_at(left_words, lit(index)) for index in (-1, -2)
    )
    next_word = nullif(regexp_extract(lower(after), r"\p{L}+", 0), lit(""))
    unigram = concat(prev_word, lit(" _"))
    bigram = concat(second_prev_word, lit(" "), unigram)
    return array_compact(array(unigram, bigram, concat(unigram, lit(" "), next_word)))


def _find_regex_matches(docs: DataFrame) -> DataFrame:
    """Return all seed and candidate regex matches, unvalidated, with their surrounding text."""
    text = col("text")
    matches_per_kind = [
        struct(
            lit(kind).alias("kind"),
            regexp_extract_all(text, lit(pattern), 0).alias("values"),
            split(text, pattern, -1).alias("gaps"),
        )
        for kind, pattern in {**SEED_REGEXES, CANDIDATE_KIND: CANDIDATE_REGEX}.items()
    ]
    n_values = size("values")
    before, after = (F.slice("gaps", start, n_values) for start in (1, 2))
    matches_with_context = arrays_zip(
        before.alias("before"), "values", after.alias("after")
    )
    return (
        docs.where(text.rlike("[0-9@]"))
        .select(row_key(), inline(array(*matches_per_kind)))
        .select(
            "row_key", "kind", posexplode(matches_with_context).alias("number", "match")
        )
        .select(
            "row_key",
            "kind",
            "number",
            col("match.values").alias("value"),
            length("match.before").cast("long").alias("gap"),
            right("match.before", lit(CONTEXT_CHARACTERS)).alias("before"),
            left("match.after", lit(CONTEXT_CHARACTERS)).alias("after"),
        )
    )


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Return the seeds and the candidates that overlap no seed, with spans and context patterns.

    Identifiers are hashed here so that raw values are never written to shared storage.
    """
    value, kind = col("value"), col("kind")
    matches = _find_regex_matches(docs).select(
        "row_key",
        "kind",
        "number",
        "gap",
        length(value).alias("length"),
        _is_valid(kind, value).alias("valid"),
        xxhash64(lower(value)).alias("instance"),
        _build_context_patterns(col("before"), col("after")).alias("patterns"),
    )
    match_window = Window.partitionBy("row_key", "kind").orderBy("number")
    spans = (
        matches.repartition("row_key")
        .dropDuplicates(["row_key", "kind", "number"])
        .withColumn("end", F.sum(col("gap") + col("length")).over(match_window))
        .withColumn("start", col("end") - col("length"))
        .where("valid")
    )
    is_seed = kind != CANDIDATE_KIND
    doc_window = Window.partitionBy("row_key")
    prev_seed_end = F.max(when(is_seed, col("end"))).over(doc_window.orderBy("start"))
    next_seed_start = F.min(when(is_seed, col("start"))).over(
        doc_window.orderBy(desc("start"))
    )
    overlaps = coalesce(
        (prev_seed_end > col("start")) | (next_seed_start < col("end")), lit(False)
    )
    return (
        spans.withColumn("overlaps", overlaps)
        .where(is_seed | ~col("overlaps"))
        .select("row_key", "kind", "start", "end", "instance", "patterns")
    )


def _score_patterns(
    edges: DataFrame, instances: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    """Score patterns from known identifiers and return those that reach the threshold.

    The result has ``pattern``, ``kind`` and ``confidence``.
    """
    stats_per_kind = (
        join_skewed_lookup(edges, instances, ["instance"])
        .groupBy("pattern", "kind")
        .agg(count("*").alias("degree"), F.sum("confidence").alias("support"))
    )
    degree = F.sum("degree").over(Window.partitionBy("pattern"))
    scored = stats_per_kind.withColumn(
        "confidence", col("support") / (degree + settings.doubt)
    )
    return scored.where(col("confidence") >= settings.threshold).drop(
        "degree", "support"
    )


def _bootstrap_instances(mentions: DataFrame, settings: BootstrapConfig) -> DataFrame:
    """Return ``instance``, ``kind`` and ``confidence`` for all seed and discovered identifiers."""
    edges = checkpoint_dataframe(
        mentions.select("instance", explode("patterns").alias("pattern")).distinct()
    )
    seeds = mentions.where(col("kind") != CANDIDATE_KIND).select(
        "instance", "kind", lit(1.0).alias("confidence")
    )

    def keep_highest_confidence(predictions: DataFrame) -> DataFrame:
        kind = F.max(struct("confidence", "kind"))["kind"].alias("kind")
        return checkpoint_dataframe(
            predictions.groupBy("instance").agg(
                kind, F.max("confidence").alias("confidence")
            )
        )

    instances = keep_highest_confidence(seeds)
    total_confidence = 0.0
    for _ in range(settings.rounds):
        patterns = checkpoint_dataframe(_score_patterns(edges, instances, settings))
        prev_total = total_confidence
        total_confidence = patterns.agg(F.sum("confidence")).first()[0] or 0.0
        if math.isclose(total_confidence, prev_total):
            break
        discovered = join_skewed_lookup(edges, patterns, ["pattern"], "inner").select(
            "instance", "kind", (col("confidence") * settings.decay).alias("confidence")
        )
        instances = keep_highest_confidence(seeds.unionByName(discovered))
    return instances


def _detect_spans(docs: DataFrame, settings: BootstrapConfig) -> DataFrame:
    """Return ``row_key``, ``kind``, ``start``, ``end``, ``seed`` and ``confidence`` per span."""
    mentions = checkpoint_dataframe(_extract_mentions(docs))
    is_seed = col("kind") != CANDIDATE_KIND
    seeds = mentions.where(is_seed).withColumns(
        {"seed": lit(True), "confidence": lit(1.0)}
    )
    candidates = mentions.where(~is_seed).drop("kind").withColumn("seed", lit(False))
    discovered = join_skewed_lookup(
        candidates, _bootstrap_instances(mentions, settings), ["instance"], "inner"
    )
    return seeds.unionByName(discovered).drop("instance", "patterns")


def find_personal_data(
    docs: DataFrame, settings: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return each document's ``doc_id`` and ``spans``, sorted by ``PII_KINDS`` order, then start.

    Each span has ``kind``, ``start`` and ``end`` (code point offsets, end exclusive), ``seed`` and
    ``confidence``. Seeds are the leftmost, non-overlapping matches of each regex in
    ``SEED_REGEXES`` that pass validation: octets up to 255 for IPs, 16 to 19 digits with a valid
    Luhn checksum for cards, and 8 to 15 digits for phones. Seeds of different kinds may overlap.
    All other spans are discovered identifiers, which are reported wherever they occur and never
    overlap a seed. If kinds tie on confidence, the alphabetically last one is used.
    """
    span = struct("kind", "start", "end", "seed", "confidence")
    sortable_span = struct(
        array_position(lit(list(PII_KINDS)), col("kind")), span.alias("span")
    )
    spans_by_doc = (
        _detect_spans(docs, settings)
        .groupBy("row_key")
        .agg(sort_array(collect_list(sortable_span))["span"].alias("spans"))
    )
    return join_on_row_key(docs, spans_by_doc, "doc_id").select(
        "doc_id", array_or_empty("spans").alias("spans")
    )


def redact_personal_data(
    docs: DataFrame, settings: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Replace each span found by ``find_personal_data`` with a placeholder such as <EMAIL>.

    Overlapping spans are merged and use the first span's placeholder. Texts without spans,
    including nulls, are left unchanged.
    """
    span_window = Window.partitionBy("row_key").orderBy("start", desc("end"), "kind")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    redaction = when(col("start") >= col("covered"), struct("start", "covered", "kind"))
    redactions_by_doc = (
        _detect_spans(docs, settings)
        .withColumn("covered", coalesce(prev_max_end, lit(0)))
        .groupBy("row_key")
        .agg(
            sort_array(collect_list(redaction)).alias("cuts"),
            F.max("end").alias("last_end"),
        )
    )

    def apply_redactions(characters: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = F.slice(
                characters, (start + 1).cast("int"), (end - start).cast("int")
            )
            return array_join(segment, "")

        def build_redacted_segment(redaction: Column) -> Column:
            placeholder = concat(lit("<"), upper(redaction["kind"]), lit(">"))
            return concat(
                slice_text(redaction["covered"], redaction["start"]), placeholder
            )

        trailing_text = slice_text(col("last_end"), size(characters))
        return concat(
            array_join(transform("cuts", build_redacted_segment), ""), trailing_text
        )

    text = col("doc.text")
    redacted = when(col("cuts").isNull(), text).otherwise(
        evaluate_once(split(text, ""), apply_redactions)
    )
    return join_on_row_key(docs, redactions_by_doc, row_as_struct(docs)).select(
        columns_with_text(docs, redacted)
    )
