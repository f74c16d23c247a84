import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from modelyard.llm.packing import (
    solve_subset_sum,
    assemble_sequences,
    pack_documents,
    assign_chunks_to_sequences,
    plan_bins,
)
from modelyard.llm.reports import packing_report
from modelyard.llm.subwords import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    resolve_tokenizer_path,
)
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    run_duckdb_query,
    sort_rows,
)
from tests.support import to_records

length_counts = st.dictionaries(st.integers(1, 30), st.integers(1, 5), max_size=5)


@given(length_counts, st.integers(0, 60))
def test_subset_sum_is_optimal(counts, capacity):
    selected = solve_subset_sum(sorted(counts), counts, capacity)
    sums = (
        np.dot(quantities, list(counts))
        for quantities in product(*(range(n + 1) for n in counts.values()))
    )
    assert selected <= Counter(counts)
    assert sum(selected.elements()) == max(total for total in sums if total <= capacity)


@given(length_counts, st.sampled_from([1, 10**9]))
def test_bin_plan_assigns_each_chunk_exactly_once(counts, factor):
    counts, assigned_counts = {
        length: n * factor for length, n in counts.items()
    }, Counter()
    for contents, n_bins in plan_bins(counts, 30):
        assert sum(contents.elements()) <= 30
        assigned_counts.update(
            {length: copies * n_bins for length, copies in contents.items()}
        )
    assert assigned_counts == counts


def test_bin_plan_uses_fewer_bins_than_best_fit():
    assert sum(n_bins for _, n_bins in plan_bins({4: 2, 3: 4}, 10)) == 2


def expected_pieces(rows, tokenizer_name, capacity):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(None, tokenizer_name))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, chunk_index, start, np.array(
                ids[start : start + capacity], "<u4"
            ).tobytes()


def assert_contiguous_packing(assignments, capacity):
    sequences = defaultdict(list)
    for row in assignments:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks))
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= capacity
        )
    return len(sequences)


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_chunk_token_ids_match_full_text_tokenization(spark, name):
    texts = ["It's 42, é ́x\x1c<|endoftext|>!", "a ¤ b¤ ¤", "a " * 63, "a " * 64]
    rows = [*enumerate(texts), *make_edge_case_rows("Some words.")]
    packed_df = pack_documents(
        make_documents_df(spark, rows), resolve_tokenizer_path(None, name), 64
    ).cache()
    assignments = to_records(packed_df)
    actual = [
        (row["doc_id"], row["piece"], row["start"], row["ids"]) for row in assignments
    ]
    assert sort_rows(actual) == sort_rows(expected_pieces(rows, name, 64))
    assert_contiguous_packing(assignments, 64)
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in to_records(assemble_sequences(packed_df))
    }
    assert all(
        sequences[row["sequence_id"]][4 * row["offset"] :].startswith(row["ids"])
        for row in assignments
    )
    packed_df.unpersist()


def test_packing_handles_skewed_chunk_lengths(spark, many_chunks):
    chunks_df = spark.range(3_000).selectExpr(
        "id AS doc_id", "0 AS piece", "IF(id % 3 = 0, 4L, 3L) AS length"
    )
    assert (
        assert_contiguous_packing(
            to_records(assign_chunks_to_sequences(chunks_df, 10)), 10
        )
        == 1_000
    )


def test_packing_handles_empty_input_and_rejects_oversized_chunks(spark):
    assert pack_documents(make_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="from 1 to 4"):
        assign_chunks_to_sequences(
            spark.range(1).selectExpr("id AS doc_id", "0 AS piece", "5L AS length"), 4
        )


def test_report_matches_reference_on_sample_corpus(spark, medium):
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in to_records(run_duckdb_query(medium, "FROM documents"))
    ]
    assignments = to_records(packing_report(spark, medium))
    expected = [
        (*chunk_key, zlib.crc32(ids))
        for *chunk_key, ids in expected_pieces(rows, WORD_TOKENIZER, 4096)
    ]
    assert sorted(
        (r["doc_id"], r["piece"], r["start"], r["ids_crc32"]) for r in assignments
    ) == sorted(expected)
    min_sequences = -(-sum(row["length"] for row in assignments) // 4096)
    assert assert_contiguous_packing(assignments, 4096) <= min_sequences + 1
