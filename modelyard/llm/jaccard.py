"""Near-duplicate detection using an exact Jaccard self-join on word shingles.

1. Documents with identical shingle sets are deduplicated into a single set.
2. Sets with too many unique shingles to reach the similarity threshold are pruned.
3. The remaining sets are partitioned into bounded-size home tiles, co-locating similar sets. A set
   also probes the tiles whose prefixes (rarest shingles) overlap its own. Prefix filtering
   guarantees that no match is missed.
4. Each task joins one tile to a bounded subset of its probe sets using signature trees. It emits
   a link count per set and a spanning forest rather than the matching pairs.
5. Spark merges the forests into connected components.

A large cluster of near duplicates spans many tiles, which would all probe each other. Unless exact
link counts are requested, these tiles are first joined internally and to a few representative
sets. Sets that end up in the same component need no further comparison, so only those outside the
cluster's largest component probe other tiles.

Shingles and sets are identified by 64-bit hashes, so the result is exact barring hash collisions.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    lit,
    min_by,
    pmod,
    sequence,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_64_intdigest

from modelyard.llm.batches import (
    Words,
    hash_strings,
    make_list_array,
    map_texts,
    combine_hashes,
    lengths_to_offsets,
)
from modelyard.llm.components import connected_components, local_connected_components
from modelyard.llm.corpus import join_on_row_key, row_key, row_as_struct, materialize
from modelyard.llm.signature_tree import Level, build_bitmaps, find_similar_pairs
from modelyard.operators.rows import broadcast_if_small, join_skewed_lookup
from modelyard.session import checkpoint_dataframe


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and tile size limits for the self-join.

    Two texts are linked if the Jaccard similarity of their ``n_words``-word shingles is at least
    ``percent`` percent. A tile holds about ``tile_sets`` sets, or fewer if they reach
    ``tile_shingles`` shingles in total. Both limits bound task memory and do not affect results.
    """

    n_words: int = 5
    percent: int = 80
    tile_sets: int = 256
    tile_shingles: int = 1 << 19

    def __post_init__(self) -> None:
        if self.n_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle has at least one word, and percent is from 1 to 100."
            )

    def spare(self, size: Column) -> Column:
        """Return how many shingles of a set of this size may be missing from a matching set."""
        return size - floor((size * self.percent + 99) / 100)

    def load(self, size: Column) -> Column:
        """Return how much of a tile's ``tile_shingles`` capacity a set of this size uses."""
        return greatest(size, lit(self.tile_shingles // self.tile_sets))


def _compute_shingle_sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. A text under ``n_words`` is one shingle."""
    words = Words.of(pc.ascii_lower(texts))
    hashes = hash_strings(words.spellings)[words.index]
    n_remaining = words.starts[1:][words.text] - np.arange(len(hashes))
    shingles = hashes
    for step in range(1, n_words):
        shingles = combine_hashes(
            shingles, np.roll(hashes, -step) * (n_remaining > step)
        )
    sets = []
    for start, length in zip(words.starts, words.lengths):
        n_shingles = max(length - n_words + 1, 1) if length else 0
        text_shingles = np.sort(shingles[start : start + n_shingles].view(np.int64))
        sets.append(
            text_shingles[np.append(True, text_shingles[1:] != text_shingles[:-1])]
            if length
            else text_shingles
        )
    return sets


def _with_shingle_sets(
    df: DataFrame, similarity: SimilarityConfig, sample_fraction: float
) -> DataFrame:
    """Add ``set_id``, ``size`` and the ``shingles`` in the lowest ``sample_fraction`` of the hash range."""
    max_hash = min(int(sample_fraction * 2**64), 2**64 - 1) - 2**63

    def compute_set_columns(texts: pa.Array) -> list[pa.Array]:
        sets = _compute_shingle_sets(texts, similarity.n_words)
        set_ids = np.array(
            [xxh3_64_intdigest(shingles) for shingles in sets], np.uint64
        )
        sampled = [
            shingles[: np.searchsorted(shingles, max_hash, side="right")]
            for shingles in sets
        ]
        return [
            pa.array(set_ids.view(np.int64)),
            pa.array([len(shingles) for shingles in sets], pa.int64()),
            make_list_array(
                lengths_to_offsets([len(shingles) for shingles in sampled]),
                np.concatenate(sampled),
            ),
        ]

    return map_texts(
        df, compute_set_columns, "set_id long, size long, shingles array<long>"
    )


def _count_unique_shingles(
    docs: DataFrame, n_shingles: int, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``n_own``, a lower bound on the number of shingles unique to each ``set_id``.

    A set can be pruned once it has more unique shingles than ``similarity.spare`` allows. Sampling
    twice that fraction of all shingles prunes most sets, and any that are missed just go through
    the full join. Since undercounting is safe, hashes are truncated to enough bits to distinguish
    most of the corpus's ``n_shingles``, which shrinks the shuffle.
    """
    sample_fraction = min(1.0, 2 * (100 - similarity.percent) / 100)
    return (
        _with_shingle_sets(docs.select("text"), similarity, sample_fraction)
        .select("set_id", explode("shingles").alias("shingle"))
        .groupBy(
            col("shingle").bitwiseAND(2 ** min(n_shingles.bit_length() + 5, 63) - 1)
        )
        .agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("last"))
        .where(col("set_id") == col("last"))
        .groupBy("set_id")
        .agg(count("*").alias("n_own"))
    )


def _find_candidate_sets(
    docs: DataFrame, distinct_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``set_id``, ``size``, ``copies``, ``shared`` and ``prefix`` for sets that may match.

    ``shared`` lists the shingles that also occur in another candidate set, rarest first. ``prefix``
    is the leading slice of that list, and any two linked sets have a prefix shingle in common.
    """
    n_shingles = distinct_sets.agg(F.sum("size")).first()[0] or 0
    candidates = (
        distinct_sets.join(
            _count_unique_shingles(docs, n_shingles, similarity), "set_id", "left"
        )
        .where(
            (col("size") > 0) & (zeroifnull("n_own") <= similarity.spare(col("size")))
        )
        .select("row_key", "copies")
    )
    texts = (
        docs.select(row_key(), "text")
        .join(broadcast_if_small(candidates), "row_key")
        .drop("row_key")
    )
    sets = checkpoint_dataframe(_with_shingle_sets(texts, similarity, 1.0))
    postings = sets.select("set_id", explode("shingles").alias("shingle"))
    shared_counts = postings.groupBy("shingle").count().where(col("count") > 1)
    rarest_first = sort_array(collect_set(struct("count", "shingle")))["shingle"].alias(
        "shared"
    )
    shared = (
        join_skewed_lookup(postings, shared_counts, ["shingle"], "inner")
        .groupBy("set_id")
        .agg(rarest_first)
    )
    prefix_length = similarity.spare(col("size")) + 1 - (col("size") - F.size("shared"))
    return (
        shared.join(sets.drop("shingles").dropDuplicates(["set_id"]), "set_id")
        .where(prefix_length > 0)
        .withColumn("prefix", F.slice("shared", 1, prefix_length.cast("int")))
    )


def _assign_home_tiles(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each ``set_id`` with its ``load``, its home ``tile`` and the shared part of its ``prefix``.

    The home tile is keyed by the set's most frequent prefix shingle, which co-locates near
    duplicates. A key whose load exceeds one tile is salted across as many tiles as needed.
    """
    load = similarity.load(col("size")).alias("load")
    postings = sets.select("set_id", load, explode("prefix").alias("shingle"))
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("n"), F.sum("load").alias("crowd")
    )
    home_keys = (
        join_skewed_lookup(
            postings, shingle_stats.where(col("n") > 1), ["shingle"], "inner"
        )
        .groupBy("set_id", "load")
        .agg(
            F.max(struct("n", "shingle", "crowd")).alias("hub"),
            collect_list("shingle").alias("prefix"),
        )
    )
    salt = pmod("set_id", ceil(col("hub.crowd") / similarity.tile_shingles))
    return home_keys.select(
        "set_id", "load", xxhash64("hub.shingle", salt).alias("tile"), "prefix"
    )


def _build_postings(tiled_sets: DataFrame) -> DataFrame:
    shingle_expr = "explode(prefix) AS shingle"
    return tiled_sets.selectExpr(
        "set_id", "load", "tile AS own", shingle_expr, "false AS inside"
    )


def _find_hot_postings(postings: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the postings of hot shingles, whose total load exceeds one tile.

    ``envoy`` is the shingle's representative set: the one with the smallest ``set_id``.
    """
    representative_aggs = F.min("set_id").alias("envoy"), min_by(
        "load", "set_id"
    ).alias("envoy_load")
    hot_shingles = postings.groupBy("shingle").agg(
        *representative_aggs, F.sum("load").alias("crowd")
    )
    hot_shingles = hot_shingles.where(col("crowd") > similarity.tile_shingles).drop(
        "crowd"
    )
    return materialize(join_skewed_lookup(postings, hot_shingles, ["shingle"], "inner"))


def _assign_representative_tiles(hot_postings: DataFrame) -> DataFrame:
    """Assign each set to its home tile, and each representative to every tile with its shingle."""
    home_assignments = hot_postings.selectExpr(
        "set_id", "load", "own AS tile", "true AS home"
    )
    assignments = home_assignments.union(
        hot_postings.selectExpr("envoy", "envoy_load", "own", "false")
    )
    return assignments.groupBy("set_id", "load", "tile").agg(
        bool_or("home").alias("home")
    )


def _flag_largest_component(
    postings: DataFrame, hot_postings: DataFrame, roots: DataFrame
) -> DataFrame:
    """Set ``inside`` on postings whose set is in the largest known component of that hot shingle."""
    labelled = hot_postings.join(roots, "set_id").select("set_id", "shingle", "root")
    component_sizes = labelled.groupBy("shingle", "root").count().groupBy("shingle")
    largest = component_sizes.agg(F.max(struct("count", "root"))["root"].alias("root"))
    largest_members = join_skewed_lookup(
        labelled, largest, ["shingle", "root"], "inner"
    )
    joined = postings.join(largest_members, ["set_id", "shingle"], "left")
    return materialize(
        joined.withColumn("inside", col("root").isNotNull()).drop("root")
    )


def _assign_comparison_tiles(postings: DataFrame) -> DataFrame:
    """Assign each ``set_id`` to every ``tile`` that needs it, flagging its ``home`` tile.

    Every pair sharing a prefix shingle is compared unless both sets are flagged ``inside``. The pair
    is compared in the flagged set's tile if there is one, and otherwise in the lower of the two tiles.
    """
    shingle_tiles = postings.groupBy("shingle", col("own").alias("tile"))
    shingle_tiles = shingle_tiles.agg(bool_or("inside").alias("has_insiders"))
    probes = join_skewed_lookup(
        postings.where(~col("inside")), shingle_tiles, ["shingle"], "inner"
    )
    probes = probes.where("tile < own OR (tile > own AND has_insiders)")
    home_assignments = postings.selectExpr(
        "set_id", "load", "own AS tile", "true AS home"
    )
    return home_assignments.union(
        probes.selectExpr("set_id", "load", "tile", "false")
    ).distinct()


def _seats(visits: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Split the tile assignments in ``visits`` into sub-partitions, identified by ``part``.

    Probe sets are hash-partitioned across a tile's parts, and home sets are replicated to all parts.
    """
    visits = checkpoint_dataframe(visits)
    probe_load = F.sum(when(~col("home"), col("load")).otherwise(0))
    n_parts = greatest(ceil(probe_load / similarity.tile_shingles), lit(1)).alias(
        "n_parts"
    )
    probe_part = array(pmod(xxhash64("set_id", "tile"), "n_parts"))
    parts = when(col("home"), sequence(lit(0), col("n_parts") - 1)).otherwise(
        probe_part
    )
    return join_skewed_lookup(
        visits, visits.groupBy("tile").agg(n_parts), ["tile"]
    ).select("set_id", "tile", explode(parts).alias("part"), "home")


def _self_join_tile(rows: pa.Table, percent: int) -> pa.Table:
    """Return the linked document count and component ``root`` of each set with links in this tile."""
    rows = rows.sort_by("size").combine_chunks()
    set_ids, sizes, copies, is_home = (
        rows[name].to_numpy() for name in ("set_id", "size", "copies", "home")
    )
    home_rows = np.flatnonzero(is_home)
    # Only the first part of a tile also joins the home sets to each other.
    probe_rows = np.flatnonzero(~is_home | (rows["part"][0].as_py() == 0))
    a = b = np.empty(0, np.int64)
    if len(home_rows) and len(probe_rows):
        row_indices = pc.list_parent_indices(rows["shared"]).to_numpy()
        shingles = pc.list_flatten(rows["shared"]).to_numpy()
        _, token_ids, counts = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        is_relevant = (counts > 1) & (np.bincount(token_ids, is_home[row_indices]) > 0)
        mask = is_relevant[token_ids]
        bit_index = np.cumsum(is_relevant) - 1
        bitmaps = build_bitmaps(
            len(sizes),
            row_indices[mask],
            bit_index[token_ids[mask]],
            int(is_relevant.sum()),
        )
        left, right = (
            Level(bitmaps[side], sizes[side], sizes[side])
            for side in (home_rows, probe_rows)
        )
        a, b = find_similar_pairs(left, right, percent)
        a, b = home_rows[a], probe_rows[b]
        a, b = (side[~is_home[b] | (a < b)] for side in (a, b))
    n_links = np.bincount(a, copies[b], len(sizes)) + np.bincount(
        b, copies[a], len(sizes)
    )
    order = np.argsort(set_ids)
    rank = np.argsort(order)
    roots = set_ids[order][local_connected_components(len(sizes), rank[a], rank[b])][
        rank
    ]
    result = pa.table(
        {"set_id": set_ids, "root": roots, "n_links": n_links.astype(np.int64)}
    )
    return result.filter(n_links > 0)


def _find_links(
    visits: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def join_tile(rows: pa.Table) -> pa.Table:
        return _self_join_tile(rows, similarity.percent)

    assigned_sets = sets.drop("prefix").join(
        broadcast_if_small(_seats(visits, similarity)), "set_id"
    )
    tiles = assigned_sets.groupBy("tile", "part")
    return checkpoint_dataframe(
        tiles.applyInArrow(join_tile, "set_id long, root long, n_links long")
    )


def _find_components(links: DataFrame) -> DataFrame:
    edges = links.select(col("set_id").alias("a"), col("root").alias("b"))
    return connected_components(edges).withColumnRenamed("node", "set_id")


def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Return each row's ``row_key``, ``size``, ``n_links`` and the ``first`` key of its group.

    Without ``count_links``, ``n_links`` only indicates whether the row has any links.
    """
    doc_sets = _with_shingle_sets(docs.select(row_key(), "text"), similarity, 0.0).drop(
        "shingles"
    )
    doc_sets = checkpoint_dataframe(doc_sets)
    sort_key = struct(col("row_key.doc_id").isNull().alias("no_id"), "row_key")
    distinct_sets = checkpoint_dataframe(
        doc_sets.groupBy("set_id", "size").agg(
            count("*").alias("copies"), F.min(sort_key).alias("first")
        )
    )
    sets = _find_candidate_sets(
        docs, distinct_sets.withColumn("row_key", col("first.row_key")), similarity
    )
    sets = checkpoint_dataframe(sets)
    postings = _build_postings(
        checkpoint_dataframe(_assign_home_tiles(sets, similarity))
    )
    links = []
    if (
        not count_links
        and not (hot_postings := _find_hot_postings(postings, similarity)).isEmpty()
    ):
        links.append(
            _find_links(_assign_representative_tiles(hot_postings), sets, similarity)
        )
        postings = _flag_largest_component(
            postings, hot_postings, _find_components(links[0])
        )
    links = reduce(
        DataFrame.union,
        links,
        _find_links(_assign_comparison_tiles(postings), sets, similarity),
    )
    roots = _find_components(links)

    linked_sets = (
        distinct_sets.where(col("size") > 0)
        .join(
            links.groupBy("set_id").agg(F.sum("n_links").alias("n_links")),
            "set_id",
            "left",
        )
        .join(roots, "set_id", "left")
        .withColumn("n_links", zeroifnull("n_links") + col("copies") - 1)
        .where(col("n_links") > 0)
        .select("set_id", "n_links", "first", coalesce("root", "set_id").alias("root"))
    )
    canonical_keys = linked_sets.groupBy("root").agg(F.min("first").alias("first"))
    set_groups = join_skewed_lookup(linked_sets.drop("first"), canonical_keys, ["root"])
    return join_skewed_lookup(doc_sets, set_groups, ["set_id"]).select(
        "row_key",
        "size",
        zeroifnull("n_links").alias("n_links"),
        coalesce("first.row_key", "row_key").alias("first"),
    )


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each document.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text shorter than a shingle counts
    as one shingle, and a text without words is never linked. ``component_id`` is the smallest
    ``doc_id`` in the document's connected component; it is null only if all of those ids are null.

    ``count_links`` adds ``n_links``, the number of other rows directly linked to a row, including
    exact duplicates. This compares every pair in a near-duplicate cluster, so its cost is quadratic
    in the cluster size.
    """
    return _assign_duplicate_groups(docs, similarity, count_links).select(
        "row_key.doc_id",
        col("size").alias("n_shingles"),
        col("first.doc_id").alias("component_id"),
        *["n_links"] * count_links,
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping unlinked rows and the row with the smallest id in each group.

    Ties on id are broken by a hash of the text, and only one copy of a repeated row is kept. Texts
    without words are never linked, so they are all kept.
    """
    linked_rows = _assign_duplicate_groups(docs, similarity, count_links=False).where(
        col("n_links") > 0
    )
    keep_flags = linked_rows.groupBy(
        "row_key", (col("row_key") == col("first")).alias("stays")
    ).count()
    flagged = join_on_row_key(
        docs, keep_flags.where(~col("stays") | (col("count") > 1)), row_as_struct(docs)
    )
    row_number = F.row_number().over(
        Window.partitionBy("row_key").orderBy(to_json("doc"))
    )
    deduplicated = (
        flagged.where("stays")
        .withColumn("repeat", row_number)
        .where(col("repeat") == 1)
    )
    return (
        flagged.where(col("stays").isNull())
        .select("doc.*")
        .union(deduplicated.select("doc.*"))
    )
