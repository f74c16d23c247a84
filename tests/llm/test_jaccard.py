import random
from collections import Counter

import numpy as np
import pytest

from modelyard.llm import jaccard
from modelyard.llm.components import connected_components
from modelyard.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from modelyard.llm.reports import near_duplicate_report
from modelyard.llm.reports_sql import SHINGLE_COMPONENTS_SQL
from modelyard.llm.signature_tree import Level, build_bitmaps, find_similar_pairs
from tests.llm.support import (
    assert_preserves_columns,
    make_documents_df,
    make_edge_case_rows,
    collect_id_text_pairs,
    generate_text,
    run_duckdb_query,
    split_on_whitespace,
    sort_rows,
)
from tests.support import assert_same_rows


def meets_jaccard_threshold(a, b, percent):
    return bool(a) and 100 * len(a & b) >= percent * len(a | b)


def reference_clusters(rows, similarity):
    n, shingle_sets = similarity.n_words, []
    for words in (split_on_whitespace(text) for _, text in rows):
        shingle_sets.append(
            {
                tuple(words[i : i + n])
                for i in range(max(len(words) - n + 1, 1))
                if words
            }
        )
    neighbors = [
        [
            j
            for j, other in enumerate(shingle_sets)
            if i != j and meets_jaccard_threshold(shingles, other, similarity.percent)
        ]
        for i, shingles in enumerate(shingle_sets)
    ]
    for i, (doc_id, _) in enumerate(rows):
        visited, frontier = {i}, {i}
        while frontier := {j for k in frontier for j in neighbors[k]} - visited:
            visited |= frontier
        component_id = min({rows[j][0] for j in visited} - {None}, default=None)
        yield doc_id, len(shingle_sets[i]), component_id, len(neighbors[i])


def make_near_duplicate_corpus():
    """Generate edit chains near the threshold, a large near-duplicate cluster, and short texts."""
    rng, texts = random.Random(0), []
    for seed in range(12):
        words = generate_text(seed, rng.choice([12, 40, 90])).split()
        for _ in range(12):
            words[rng.randrange(len(words))] = generate_text(rng.random(), 1)
            texts += [" ".join(words), " ".join(words[: -rng.randint(1, 8)]).upper()]
    base_words = generate_text(50, 80).split()
    shared_prefix = generate_text(51, 30)
    texts += [
        " ".join([*base_words[: n % 80], f"x{n % 150}", *base_words[n % 80 + 1 :]])
        for n in range(170)
    ]
    texts += [f"{shared_prefix} {generate_text(n, n % 9)}" for n in range(100, 140)]
    return texts + [generate_text(n, n % 7, 2) for n in range(40)]


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(4, 85, 8, 1_000),
        SimilarityConfig(1, 50, 32),
        SimilarityConfig(2, 100),
    ],
)
def test_clusters_match_brute_force(spark, similarity):
    rows = [
        *enumerate(make_near_duplicate_corpus()),
        *make_edge_case_rows(generate_text(7, 20)),
    ]
    clusters_df = group_near_duplicates(
        make_documents_df(spark, rows), similarity, count_links=True
    )
    assert sort_rows(map(tuple, clusters_df.collect())) == sort_rows(
        reference_clusters(rows, similarity)
    )


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(4, 85, 8, 1_000), SimilarityConfig(2, 60, 4)]
)
def test_joining_large_clusters_by_representatives_preserves_components(
    spark, similarity
):
    rows = [
        *enumerate(make_near_duplicate_corpus()),
        *make_edge_case_rows(generate_text(7, 20)),
    ]
    actual = group_near_duplicates(make_documents_df(spark, rows), similarity).collect()
    expected = (row[:3] for row in reference_clusters(rows, similarity))
    assert sort_rows(map(tuple, actual)) == sort_rows(expected)


def test_shuffle_size_scales_linearly_with_cluster_size(spark, monkeypatch):
    shuffle_row_counts = Counter()

    def spy_on_assignments(input_df, similarity, original=jaccard._seats):
        assignments_df = original(input_df, similarity)
        shuffle_row_counts[cluster_size] += assignments_df.count()
        return assignments_df

    monkeypatch.setattr(jaccard, "_seats", spy_on_assignments)
    base_words = generate_text(3, 60).split()
    for cluster_size in (2_000, 4_000):
        texts = [
            " ".join([*base_words[: n % 60], f"x{n}", *base_words[n % 60 + 1 :]])
            for n in range(cluster_size)
        ]
        clusters_df = group_near_duplicates(
            make_documents_df(spark, texts), SimilarityConfig(2, 80, tile_sets=32)
        )
        assert {row["component_id"] for row in clusters_df.collect()} == {0}
    assert shuffle_row_counts[4_000] < 2.2 * shuffle_row_counts[2_000] < 3 * 4_000


def test_signature_tree_pairs_match_brute_force():
    rng = random.Random(1)
    sets = [
        set(rng.sample(range(low, low + 14), rng.randint(1, 14))) for low in range(150)
    ]
    set_ids, bits = np.array(
        [(i, bit) for i, members in enumerate(sets) for bit in members]
    ).T
    bitmaps = build_bitmaps(len(sets), set_ids, bits, 164)
    sizes = np.array(list(map(len, sets)))
    left, right = (Level(bitmaps[:n], sizes[:n], sizes[:n]) for n in (150, 21))
    expected = {
        (a, b)
        for a in range(150)
        for b in range(21)
        if meets_jaccard_threshold(sets[a], sets[b], 60)
    }
    assert set(zip(*find_similar_pairs(left, right, 60))) == expected


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(2).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((1_000, leaf) for leaf in range(500, 600)),
        (700, 700),
    ]
    roots = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    assert roots == dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
        [*range(501, 600), 1_000], 500
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    rows = [
        (7, text),
        (3, f"{text} more"),
        (None, text),
        (3, f"{text} more"),
        (9, other_text),
    ]
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, [*rows, (10, None), (11, ""), (11, "")])
    )
    assert collect_id_text_pairs(deduplicated_df) == sort_rows(
        [rows[1], rows[4], (10, None), (11, ""), (11, "")]
    )
    assert_preserves_columns(deduplicated_df)
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_report_matches_reference_sql(spark, medium):
    assert_same_rows(
        near_duplicate_report(spark, medium),
        run_duckdb_query(medium, SHINGLE_COMPONENTS_SQL),
    )
