import pytest

from modelyard.llm.decontamination import decontaminate, find_contamination
from modelyard.llm.reports import contamination_report
from modelyard.llm.reports_sql import BENCHMARK_OVERLAPS_SQL
from modelyard.session import create_local_dataframe
from tests.llm.support import (
    assert_preserves_columns,
    assert_no_python_udfs,
    make_documents_df,
    make_edge_case_rows,
    collect_id_text_pairs,
    split_words,
    generate_text,
    run_duckdb_query,
    sort_rows,
)
from tests.support import assert_same_rows

LONG_ITEM = generate_text(1, 14)
BENCHMARK_ITEMS = [
    (10, LONG_ITEM),
    (9, LONG_ITEM),
    (3, "Élan, two"),
    (4, "..."),
    (5, None),
    (None, "lone"),
]


def make_benchmark_df(spark, items):
    rows = ({"item_id": item_id, "text": text} for item_id, text in items)
    return create_local_dataframe(spark, rows, "item_id bigint, text string")


def reference_contamination(text):
    words = split_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        item_words = split_words(item_text)
        ngram_size = min(len(item_words), 10)
        item_ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
            if ngram_size
        }
        for start in range(len(words)):
            if tuple(words[start : start + ngram_size]) in item_ngrams:
                matched_positions |= set(range(start, start + ngram_size))
                matched_item_ids |= {item_id} - {None}
    return len(words), sorted(matched_positions), sorted(matched_item_ids)


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_find_contamination_matches_brute_force(spark, broadcast_bytes):
    nine_word_prefix = " ".join(LONG_ITEM.split()[:9])
    texts = [
        f"a {LONG_ITEM.upper()}! b",
        nine_word_prefix,
        "Élan-TWO Élan two",
        "élan two",
        "so lone",
    ]
    rows = [*enumerate(texts), *make_edge_case_rows(LONG_ITEM)]
    contamination_df = find_contamination(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, BENCHMARK_ITEMS),
        10,
        broadcast_bytes,
    )
    assert sort_rows(map(tuple, contamination_df.collect())) == sort_rows(
        (doc_id, *reference_contamination(text)) for doc_id, text in rows
    )
    assert_no_python_udfs(contamination_df)


def test_decontaminate_removes_spans_or_documents(spark):
    texts = [f"  Keep; {LONG_ITEM}. This\ntoo!", "Clean, as it was.", None, LONG_ITEM]
    docs_df = make_documents_df(spark, texts)
    benchmark_df = make_benchmark_df(spark, BENCHMARK_ITEMS)
    spans_removed_df, docs_removed_df = (
        decontaminate(docs_df, benchmark_df, mode) for mode in ("spans", "documents")
    )
    assert collect_id_text_pairs(spans_removed_df) == [
        (0, "  Keep; This\ntoo!"),
        (1, texts[1]),
        (2, None),
        (3, ""),
    ]
    assert collect_id_text_pairs(docs_removed_df) == [(1, texts[1]), (2, None)]
    assert_preserves_columns(spans_removed_df)
    assert_preserves_columns(docs_removed_df)


def test_handles_empty_documents_or_benchmark(spark):
    assert find_contamination(
        make_documents_df(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
    ).isEmpty()
    assert (
        decontaminate(
            make_documents_df(spark, ["lone"]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )


def test_report_matches_reference_sql(spark, medium):
    report_df = contamination_report(spark, medium)
    assert_same_rows(report_df, run_duckdb_query(medium, BENCHMARK_OVERLAPS_SQL))
    assert not report_df.where("contaminated").isEmpty()
