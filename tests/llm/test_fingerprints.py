import pytest
from xxhash import xxh32_digest

from modelyard.llm.fingerprints import (
    SIGNATURE_SIZE,
    make_similarity_udf,
    fingerprint_documents,
    make_fingerprint_udf,
    build_phrase_dictionary,
)
from modelyard.session import create_local_dataframe
from tests.llm.support import make_documents_df, make_edge_case_rows, generate_text
from tests.support import to_records


def compute_similarities(spark, pairs):
    pairs_df = create_local_dataframe(
        spark, ({"a": a, "b": b} for a, b in pairs), "a string, b string"
    )
    fingerprint_udf = make_fingerprint_udf(spark)
    return [
        row[0]
        for row in pairs_df.select(
            make_similarity_udf(spark)(fingerprint_udf("a"), fingerprint_udf("b"))
        ).collect()
    ]


def reference_lempel_ziv_phrases(text):
    """Yield Lempel-Ziv phrases using the textbook trie-based parse."""
    node = root = {"phrase": b""}
    for byte in text.encode():
        if byte in node:
            node = node[byte]
        else:
            node[byte] = {"phrase": node["phrase"] + bytes([byte])}
            yield node[byte]["phrase"]
            node = root


def test_fingerprint_contains_smallest_phrase_hashes(spark):
    texts = ["", "żółć 😀" * 40, generate_text(1, 20), generate_text(2, 3_000)]
    for row in to_records(fingerprint_documents(make_documents_df(spark, texts))):
        hashes = sorted(
            set(map(xxh32_digest, reference_lempel_ziv_phrases(texts[row["doc_id"]])))
        )
        assert row["fingerprint"] == b"".join(hashes[:SIGNATURE_SIZE])


def jaccard(a, b):
    phrases_a = set(reference_lempel_ziv_phrases(a))
    phrases_b = set(reference_lempel_ziv_phrases(b))
    return len(phrases_a & phrases_b) / len(phrases_a | phrases_b)


def test_phrase_dictionary_adds_shortest_unseen_phrases():
    assert build_phrase_dictionary(b"abaabbaba") == {b"a", b"b", b"aa", b"bb", b"ab"}


def test_similarity_is_exact_for_short_texts_and_approximate_for_long_texts(spark):
    short_pairs = [
        (generate_text(1, 8), generate_text(1, 8)[:30] + generate_text(2, 4)),
        ("abc", "xyz"),
    ]
    assert compute_similarities(spark, short_pairs) == pytest.approx(
        [jaccard(*pair) for pair in short_pairs]
    )
    text = generate_text(1, 4_000)
    long_pairs = [
        (text, text[:prefix_length] + generate_text(2, 4_000)[prefix_length:])
        for prefix_length in (0, 12_000, 22_000)
    ]
    estimates = compute_similarities(spark, long_pairs)
    assert estimates == pytest.approx([jaccard(*pair) for pair in long_pairs], abs=0.12)
    assert estimates == sorted(estimates)


def test_similarity_handles_empty_texts_and_long_shared_prefixes(spark):
    text = "a" * 200_000
    assert compute_similarities(spark, [(None, ""), ("", "a"), (text, text)]) == [
        1,
        0,
        1,
    ]
    assert (
        compute_similarities(spark, [(text, text + generate_text(1, 2_000))])[0] < 0.5
    )


def test_fingerprinting_handles_edge_cases_and_empty_input(spark):
    rows = to_records(
        fingerprint_documents(
            make_documents_df(spark, make_edge_case_rows("same words"))
        )
    )
    assert len(rows) == 9 and len({row["fingerprint"] for row in rows}) == 5
    assert max(len(row["fingerprint"]) for row in rows) == 4 * SIGNATURE_SIZE
    assert fingerprint_documents(make_documents_df(spark, [])).isEmpty()
