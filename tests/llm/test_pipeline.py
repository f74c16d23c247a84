"""End-to-end pipeline tests. The injected spam, benchmark leak and email address are synthetic."""

from collections import Counter

import corpus_pipeline
from modelyard.session import checkpoint_dataframe
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    make_edge_case_rows,
    run_duckdb_query,
)
from tests.support import index_by_key


def run_pipeline_stages(spark, docs_df, data_dir):
    for name, stage in corpus_pipeline.STAGES:
        docs_df = checkpoint_dataframe(stage(spark, docs_df, data_dir))
        yield name, docs_df


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, small):
    texts = run_duckdb_query(small, "SELECT text FROM documents ORDER BY doc_id")[
        "text"
    ].to_pylist()
    benchmark_text = run_duckdb_query(
        small, "SELECT text FROM benchmark ORDER BY length(text) DESC"
    )["text"][0].as_py()
    clean_text = "We went to the old market in the morning, and it was full of people from the hills. "
    injected_docs = {
        1000: clean_text
        + "They sold cheese and wool, and we stayed there until the sun had set.",
        1001: clean_text
        + "They sold cheese and wool, and we stayed there until the sun had gone.",
        1002: "BUY!! NOW!! " * 40,
        1003: f"A note on the test. {benchmark_text} That was all of it.",
        1004: "You can write to me at someone@example.com if it is not too late for that.",
    }
    docs_df = make_documents_df(
        spark,
        [
            *enumerate(texts),
            *injected_docs.items(),
            *make_edge_case_rows(clean_text[:40]),
        ],
    )
    retained_by_stage, edge_case_counts = {}, {}
    for name, result_df in run_pipeline_stages(spark, docs_df, small):
        retained_by_stage[name] = index_by_key(
            result_df.where("doc_id >= 1000"), "doc_id"
        )
        edge_case_ids_df = result_df.where(
            "doc_id IS NULL OR doc_id IN (-1, -2, -3, -5)"
        ).select("doc_id")
        edge_case_counts[name] = Counter(
            row["doc_id"] for row in edge_case_ids_df.collect()
        )
        assert name == "packing" or result_df.columns == [
            "doc_id",
            "text",
            *CONFLICTING_COLUMNS,
        ]
    assert [sorted(rows) for rows in retained_by_stage.values()] == [
        [1000, 1001, 1003, 1004],
        [1000, 1003, 1004],
        [1000, 1004],
        [1000, 1004],
        [1000, 1004],
    ]
    # Texts with no words are dropped first, then the three rows with identical text are deduplicated.
    assert list(edge_case_counts.values()) == [{-5: 3, None: 1}, *[{-5: 2}] * 4]
    assert retained_by_stage["personal_data"][1000]["text"] == injected_docs[1000]
    assert "at <EMAIL> if" in retained_by_stage["personal_data"][1004]["text"]


def test_all_stages_handle_empty_input(spark, small):
    assert all(
        result_df.isEmpty()
        for _, result_df in run_pipeline_stages(
            spark, make_documents_df(spark, []), small
        )
    )


def test_run_packs_most_of_the_sample_corpus(spark, small):
    assert (
        120
        < corpus_pipeline.run(spark, small).select("doc_id").distinct().count()
        < 190
    )
