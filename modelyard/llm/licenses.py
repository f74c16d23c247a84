"""Detect licences in documents with ordered signature rules, using built-in Spark functions.

Most documents contain no rule keyword and are filtered out after a single pass over their words.
Each rule's regex runs only on the context window around its keyword, so the cost is linear in the
text length and nearly independent of the number of rules.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    least,
    lit,
    posexplode_outer,
    regexp_count,
    regexp_substr,
    sort_array,
    struct,
    substring_index,
    when,
)

from modelyard.llm.corpus import (
    join_on_row_key,
    count_normalized_words,
    array_or_empty,
    split_normalized_words,
    row_key,
    text_or_empty,
)
from modelyard.llm.license_rules import (
    CONFIDENCE_BY_PRIORITY,
    PRIORITIES,
    CONTEXT_WORDS,
    RULES,
    LicenseRule,
)
from modelyard.session import create_local_dataframe

RULE_SCHEMA = (
    "rule int, keyword string, regex string, label string, priority int, binding boolean, "
    "confidence double"
)


def _create_rules_df(docs: DataFrame, rules: Sequence[LicenseRule]) -> DataFrame:
    records = (
        {
            "rule": rule_index,
            "keyword": rule.keyword,
            "regex": f"(?<= )(?:{rule.signature})(?= )",
            "label": rule.label,
            "priority": rule.priority,
            "binding": rule.binding,
            "confidence": CONFIDENCE_BY_PRIORITY[rule.priority],
        }
        for rule_index, rule in enumerate(rules)
    )
    return create_local_dataframe(docs.sparkSession, records, RULE_SCHEMA)


def _count_spaces(text: Column) -> Column:
    return regexp_count(text, lit(" "))


def _find_rule_matches(docs: DataFrame, rules: Sequence[LicenseRule]) -> DataFrame:
    """Return one row per match: ``row_key``, rule fields, and ``start``/``end`` word offsets."""
    keywords = sorted({rule.keyword for rule in rules})
    position = col("place")
    n_before = least(position, lit(CONTEXT_WORDS))
    before_keyword = array_join(
        F.slice("words", position - n_before + 1, n_before), " "
    )
    from_keyword = array_join(F.slice("words", position + 1, CONTEXT_WORDS + 1), " ")
    context = concat(lit(" "), before_keyword, lit(" @"), from_keyword, lit(" "))

    # posexplode_outer stops Catalyst from inferring a size filter that would split each text again.
    keyword_hits = (
        docs.select(row_key(), split_normalized_words(text_or_empty()).alias("words"))
        .select("row_key", "words", posexplode_outer("words").alias("place", "keyword"))
        .where(col("keyword").isin(keywords))
        .select("row_key", "place", "keyword", context.alias("context"))
    )
    match = regexp_substr("context", "regex")
    matches = keyword_hits.join(
        broadcast(_create_rules_df(docs, rules)), "keyword"
    ).withColumn("match", match)
    start = position - _count_spaces(substring_index("match", "@", 1))
    return matches.where(col("match").isNotNull()).select(
        "row_key",
        "rule",
        "label",
        "priority",
        "binding",
        "confidence",
        start.cast("long").alias("start"),
        (start + _count_spaces(col("match")) + 1).cast("long").alias("end"),
    )


def _drop_contained_matches(matches: DataFrame) -> DataFrame:
    """Drop non-binding matches that are contained in another match of equal or higher priority.

    The sort order puts each match after all matches that contain it, so a running maximum of
    ``end`` per priority detects containment without pairwise comparisons.
    """
    sort_keys = ("start", desc("end"), desc("priority"), "rule")
    preceding_window = (
        Window.partitionBy("row_key")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    priority = col("priority")
    max_ends = [
        when(
            priority == level,
            F.max(when(priority >= level, col("end"))).over(preceding_window),
        )
        for level in PRIORITIES
    ]
    deduplicated = matches.repartition("row_key").dropDuplicates(
        ["row_key", "rule", "start", "end"]
    )
    with_max_end = deduplicated.withColumn("reach", coalesce(*max_ends, lit(0)))
    return with_max_end.where(col("binding") | (col("reach") < col("end")))


def scan_licenses(docs: DataFrame, rules: Sequence[LicenseRule] = RULES) -> DataFrame:
    """Return ``doc_id``, ``n_words``, licence ``detections`` and ``score`` for each document.

    Each detection has ``start`` and ``end`` (zero-based word offsets, end exclusive), ``label``,
    ``priority``, ``binding`` and ``confidence``, and detections are sorted by those fields in that
    order. A detection contained in another of equal or higher priority is suppressed unless its
    rule is binding; ties go to the earlier rule. ``score`` is the maximum confidence, or 0 if there
    are no detections.
    """
    detection = struct("start", "end", "label", "priority", "binding", "confidence")
    detections_by_doc = (
        _drop_contained_matches(_find_rule_matches(docs, rules))
        .groupBy("row_key")
        .agg(
            sort_array(collect_list(detection)).alias("detections"),
            F.max("confidence").alias("score"),
        )
    )
    return join_on_row_key(
        docs,
        detections_by_doc,
        "doc_id",
        count_normalized_words(text_or_empty()).alias("n_words"),
    ).select(
        "doc_id",
        "n_words",
        array_or_empty("detections").alias("detections"),
        coalesce("score", lit(0.0)).alias("score"),
    )
