"""Near-duplicate detection using an exact Jaccard similarity self-join on word shingles.

1. Deduplicate documents with identical shingles into one *set*, so exact duplicates are compared once.
2. Prune sets with too many unshared shingles to reach the threshold. Counting a slice of the hash
   space is enough to rule out most sets; the rest remain candidates.
3. Sort the candidates' shingles in one global order, rarest first, for prefix filtering. Similar sets
   must share a shingle in their *prefixes*. Common passages sort last and don't generate candidate pairs.
4. Assign each prefix shingle to a *bucket* (the ``home`` column) and replicate each set to its prefix's
   buckets. Shingles that occur in the same sets share a bucket, which keeps replication low.
5. In an oversized bucket, the sets close to its majority-vote centre form a *clique*. An overlap bound
   guarantees that they are all linked, so their links are counted without pairwise comparison.
6. Split each bucket into blocks. Each unresolved pair of blocks is one *cell* of bounded size, joined
   using a prefix tree. A cell emits a row per set rather than per pair.

Nothing is capped or sampled. Shingles and sets are identified by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.llm.columns import select_id_and_text, pack_row, sanitize_text
from termloom.llm.prefix_tree import Cell
from termloom.llm.runtime import Columns, map_chunks, map_groups
from termloom.llm.words import (
    hash_strings,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    split_words,
    sum_by_item,
    window_hashes,
)
from termloom.operators.graph import connected_components
from termloom.operators.joins import skew_join
from termloom.sources.scratch import (
    materialize,
    materialize_step,
    eager_shuffle_cleanup,
)

# The fraction of the hash space counted first, as a multiple of the maximum fraction of unshared
# shingles in a linked set. It only affects how many sets are pruned early.
SLICE_FACTOR = 1.6
# Target number of tokens per block. Each set counts as at least MIN_LOAD tokens.
BLOCK_TOKENS = 2**18
MIN_LOAD = 256
# A token packs a shingle's log frequency in the high bits, followed by this many bits of its hash.
HASH_BITS = 57
# Number of rounds of propagating bucket ids from shingles to their sets and back.
BUCKET_PASSES = 1


def find_jaccard_groups(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    count_links: bool = True,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Group ``docs`` (``doc_id``, ``text``) by linking rows with a Jaccard similarity of at least ``percent``.

    Shingles are the distinct n-grams of ``width`` words, with ASCII letters lowercased. A shorter text
    is a single shingle. A text that is null or has no words has no shingles and no links. The threshold
    is inclusive. Every input row produces one output row, even if its id is null or duplicated.
    Other columns are ignored, texts are never truncated, and empty input yields empty output.

    Args:
        count_links: Whether to return ``n_links``. If true, comparisons are skipped only within a clique,
            so a large near-duplicate group takes linear time if it is tightly clustered. If false, they
            are skipped for sets already known to be connected, which also covers looser groups.
        block_tokens: The block size in tokens; a task holds two blocks at a time. It doesn't affect the result.

    Returns:
        ``doc_id``; ``n_shingles``; ``component_id``, the smallest id in the row's connected component
        (null if all are null); and ``n_links``, the number of other rows linked to this one.
    """
    summaries, groups = _similarity_join(
        docs, width, percent, count_links, block_tokens
    )
    return skew_join(
        summaries.select("doc_id", "set_id", "size"), groups, "set_id", "left"
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(first.doc_id, doc_id) AS component_id",
        *["coalesce(links, 0) AS n_links"] * count_links,
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """Keep the row with the smallest id in each ``find_jaccard_groups`` group, preserving all columns.

    Rows with no words belong to no group and are kept. Rows with the same id and text are deduplicated.
    """
    summaries, groups = _similarity_join(docs, width, percent, False, block_tokens)
    grouped = skew_join(summaries.select("row_key", "set_id"), groups, "set_id", "left")
    keep_flags = grouped.groupBy("row_key").agg(
        F.expr("count(*) AS repeats"),
        F.expr("every(coalesce(first.row_key = row_key, true)) AS stays"),
    )
    duplicate_keys = materialize_step(
        keep_flags.filter("NOT stays OR repeats > 1").drop("repeats"), "stays"
    )
    keyed_rows = docs.select(pack_row(), _row_key())
    deduplicated = keyed_rows.join(duplicate_keys.rows, "row_key", "left_anti")
    if duplicate_keys.active:
        exact_duplicates = keyed_rows.join(
            duplicate_keys.rows.filter("stays"), "row_key", "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            exact_duplicates.groupBy("row_key").agg(
                F.expr("min_by(row, string(row)) AS row")
            )
        )
    return deduplicated.select("row.*")


def _row_key() -> Column:
    return F.xxhash64(F.col("doc_id").cast("long"), sanitize_text()).alias("row_key")


def _similarity_join(
    docs: DataFrame, width: int, percent: int, count_links: bool, block: int
) -> tuple[DataFrame, DataFrame]:
    """Return row summaries, and the group's ``first`` row and the ``links`` count for each duplicated or linked set."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent between 1 and 100")
    texts = select_id_and_text(docs, _row_key())
    with eager_shuffle_cleanup(docs.sparkSession):
        summarise = partial(
            _summarise_chunk, width, min(1.0, SLICE_FACTOR * (100 - percent) / 100)
        )
        schema = "doc_id long, row_key long, set_id long, size long, slice array<long>"
        summaries = materialize(map_chunks(texts, summarise, schema))
        sets = materialize(_deduplicate_sets(summaries, percent))
        ordered_sets = _build_ordered_sets(
            texts, sets.filter("promising"), width, percent
        )
        members = materialize(_assign_prefix_buckets(ordered_sets))
        links = materialize(
            _find_links(members, ordered_sets, percent, count_links, block)
        )
        return summaries, materialize(_assign_groups(sets, links))


def _deduplicate_sets(summaries: DataFrame, percent: int) -> DataFrame:
    """Return each distinct non-empty set with its ``copies`` count, ``first`` row and candidate flag (``promising``)."""
    unshared_counts = (
        summaries.selectExpr("set_id", "explode(slice) AS shingle")
        .groupBy("shingle")
        .agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("last_set_id"))
        .filter("set_id = last_set_id")
        .groupBy("set_id")
        .agg(F.expr("count(*) AS unshared"))
    )
    return (
        summaries.filter("size > 0")
        .groupBy("set_id")
        .agg(
            F.expr("max(size) AS size"),
            F.expr("count(*) AS copies"),
            F.expr("min(struct(doc_id IS NULL AS lacks_id, doc_id, row_key)) AS first"),
        )
        .join(unshared_counts, "set_id", "left")
        .selectExpr(
            "set_id",
            "copies",
            "first",
            f"100 * coalesce(unshared, 0) <= {100 - percent} * size AS promising",
        )
    )


def _build_ordered_sets(
    texts: DataFrame, sets: DataFrame, width: int, percent: int
) -> DataFrame:
    """Encode each set as ascending ``tokens``. Any matching set must share one of the first ``prefix`` tokens.

    Shingles unique to one set would sort first. They cannot match and are omitted.
    """
    candidate_texts = texts.join(
        sets.select("first.row_key", "set_id", "copies"), "row_key"
    ).dropDuplicates(["set_id"])
    schema = "set_id long, copies long, size long, shingles array<long>"
    shingled = materialize_step(
        map_chunks(candidate_texts, partial(_shingle_chunk, width), schema)
    )
    postings = shingled.rows.selectExpr(
        "set_id", "copies", "size", "explode(shingles) AS shingle"
    )
    counts = postings.groupBy("shingle").count().filter("count > 1")
    shared_shingles = materialize_step(
        counts.selectExpr("shingle", "floor(log2(count)) AS commonness")
    )
    token_expr = f"shiftleft(commonness, {HASH_BITS}) | shiftrightunsigned(shingle, {64 - HASH_BITS})"
    ordered_sets = materialize(
        skew_join(postings, shared_shingles.rows, "shingle")
        .groupBy("set_id", "copies", "size")
        .agg(F.expr(f"sort_array(collect_list({token_expr})) AS tokens"))
        .withColumn(
            "prefix", F.expr(f"int(size(tokens) - ({percent} * size + 99) div 100 + 1)")
        )
        .filter("prefix > 0")
    )
    shingled.discard()
    shared_shingles.discard()
    return ordered_sets


def _assign_prefix_buckets(ordered_sets: DataFrame) -> DataFrame:
    """Return a row per set and bucket (``home``), with the set's prefix tokens in that bucket (``own``).

    Bucket assignment doesn't affect the links. A token's bucket is the minimum set id within a few hops.
    """
    prefixes = ordered_sets.selectExpr(
        "set_id",
        f"greatest(size(tokens), {MIN_LOAD}) AS load",
        "explode(slice(tokens, 1, prefix)) AS token",
    )

    def assign_min_bucket(candidates: DataFrame) -> DataFrame:
        token_buckets = candidates.groupBy("token").agg(
            F.expr("min(home) AS home"), F.expr("count(*) AS sets")
        )
        return skew_join(
            prefixes,
            materialize(token_buckets.filter("sets > 1").drop("sets")),
            "token",
        )

    assignments = assign_min_bucket(prefixes.selectExpr("token", "set_id AS home"))
    for _ in range(BUCKET_PASSES):
        by_set = assignments.groupBy("set_id").agg(
            F.expr("min(home) AS home"), F.expr("collect_list(token) AS tokens")
        )
        assignments = assign_min_bucket(
            by_set.selectExpr("explode(tokens) AS token", "home")
        )
    return assignments.groupBy("home", "set_id", "load").agg(
        F.expr("collect_list(token) AS own")
    )


def _find_links(
    members: DataFrame,
    ordered_sets: DataFrame,
    percent: int,
    count_links: bool,
    block: int,
) -> DataFrame:
    """Return edges from ``set_id`` to ``label``. A set's ``links`` sum to the document count of its matching sets."""
    size_aggs = F.expr("count(*) AS sets"), F.expr(
        f"int(ceil(sum(load) / {block})) AS blocks"
    )
    oversized_buckets = materialize_step(
        members.groupBy("home").agg(*size_aggs).filter("blocks > 1")
    )

    def compare_sets(labelled: DataFrame) -> DataFrame:
        cells = _cells(labelled, ordered_sets, block)
        schema = "set_id long, label long, links long"
        return map_groups(
            cells, ["home", "low", "high"], partial(_join_cell, percent), schema
        )

    if not oversized_buckets.active:
        return compare_sets(members.withColumn("label", F.lit(None).cast("long")))
    bucket_sets = skew_join(
        members.select("home", "set_id"), oversized_buckets.rows, "home"
    ).join(ordered_sets, "set_id")
    if count_links:
        known_links = materialize(_find_cliques(bucket_sets, members, percent))
        join_keys = ["set_id"]
    else:
        known_links = materialize(_find_anchored_sets(bucket_sets, members, percent))
        join_keys = ["home", "set_id"]
    labelled = materialize(members.join(known_links.drop("links"), join_keys, "left"))
    return compare_sets(labelled).unionByName(known_links.drop("home"))


def _cells(members: DataFrame, ordered_sets: DataFrame, block: int) -> DataFrame:
    """Replicate each set to its cells, keyed by bucket (``home``) and block pair (``low``, ``high``).

    Sets with the same ``label`` need no comparison. Those with a bucket's largest label by load go into
    its trailing ``closed`` blocks, and pairs of closed blocks are skipped.
    """
    closed_load = "coalesce(largest.load, 0)"
    buckets = (
        members.groupBy("home", "label")
        .agg(F.expr("sum(load) AS load"))
        .groupBy("home")
        .agg(
            F.expr("sum(load) AS total"),
            F.expr("max((load, label)) FILTER (WHERE label IS NOT NULL) AS largest"),
        )
        .selectExpr(
            "home",
            "largest.label AS closed_label",
            f"int(ceil((total - {closed_load}) / {block})) AS open",
            f"int(ceil({closed_load} / {block})) AS closed",
        )
    )
    block_assignments = skew_join(
        members, materialize(buckets.filter("open > 0")), "home"
    ).selectExpr(
        "home",
        "set_id",
        "own",
        "coalesce(label, set_id) AS known_as",
        "if(label = closed_label, open + pmod(hash(set_id), closed), pmod(hash(set_id), open)) AS block",
        "if(label = closed_label, open, open + closed) AS blocks_to_meet",
    )
    return (
        block_assignments.join(ordered_sets, "set_id")
        .selectExpr("*", "explode(sequence(0, blocks_to_meet - 1)) AS other")
        .selectExpr("*", "least(block, other) AS low", "greatest(block, other) AS high")
    )


def _find_cliques(
    bucket_sets: DataFrame, members: DataFrame, percent: int
) -> DataFrame:
    """Return clique members with the clique's minimum set id as ``label`` and their ``links`` count within it.

    An oversized bucket's centre consists of the tokens in a majority of its sets. Two sets containing a
    and b of its c tokens share at least a + b - c, so they are linked if each contributes its half of the
    required overlap. A set that qualifies in several buckets is assigned to the one with the most sets.
    """
    centres = materialize(
        bucket_sets.selectExpr("home", "sets", "explode(tokens) AS token")
        .groupBy("home", "sets", "token")
        .count()
        .filter("2 * count > sets")
        .groupBy("home")
        .agg(F.expr("collect_list(token) AS centre"))
    )
    clique_members = materialize(
        skew_join(bucket_sets, centres, "home", probe=members)
        .filter(
            f"{100 + percent}L * (2 * size(array_intersect(tokens, centre)) - size(centre)) >= {2 * percent} * size"
        )
        .groupBy("set_id", "copies")
        .agg(F.expr("max((sets, home)).home AS home"))
    )
    totals = clique_members.groupBy("home").agg(
        F.expr("min(set_id) AS label"), F.expr("sum(copies) AS all_copies")
    )
    return skew_join(clique_members, totals, "home").selectExpr(
        "set_id", "label", "all_copies - copies AS links"
    )


def _find_anchored_sets(
    bucket_sets: DataFrame, members: DataFrame, percent: int
) -> DataFrame:
    """Find sets connected within their block to an oversized bucket's most representative set, returned as ``label``."""
    typicality_expr = f"aggregate(tokens, 0L, (sum, token) -> sum + shiftright(token, {HASH_BITS})) / size AS typicality"
    anchor_agg = F.expr("max((typicality, set_id)).set_id AS anchor")
    anchors = materialize(
        bucket_sets.selectExpr("home", "set_id", typicality_expr)
        .groupBy("home")
        .agg(anchor_agg)
    )
    block_expr = "explode(if(set_id = anchor, sequence(0, blocks - 1), array(pmod(hash(set_id), blocks)))) AS block"
    cells = skew_join(bucket_sets, anchors, "home", probe=members).selectExpr(
        "*", block_expr
    )
    anchored = map_groups(
        cells,
        ["home", "block"],
        partial(_link_to_anchor, percent),
        "home long, set_id long, label long",
    )
    return anchored.selectExpr("*", "0L AS links")


def _assign_groups(sets: DataFrame, links: DataFrame) -> DataFrame:
    labels = connected_components(
        links.selectExpr("set_id AS src", "label AS dst")
    ).toDF("set_id", "label")
    labelled = materialize(
        sets.join(labels, "set_id", "left")
        .join(
            links.groupBy("set_id").agg(F.expr("sum(links) AS links")), "set_id", "left"
        )
        .filter("copies > 1 OR label IS NOT NULL")
        .selectExpr(
            "set_id",
            "first",
            "coalesce(label, set_id) AS label",
            "copies - 1 + coalesce(links, 0) AS links",
        )
    )
    representatives = labelled.groupBy("label").agg(F.expr("min(first) AS first"))
    return skew_join(labelled.drop("first"), representatives, "label").drop("label")


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text, and their offsets."""
    words = split_words(texts)
    lengths = np.diff(words.offsets)
    # Zero-pad each text so that windows don't cross text boundaries and short texts fill a window.
    starts = lengths_to_offsets(lengths + width - 1)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = hash_strings(
        pc.ascii_lower(words.vocabulary)
    )[words.ids]
    counts = np.maximum(lengths - width + 1, lengths > 0)
    shingles = window_hashes(padded, width)[concat_ranges(starts[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    distinct_mask = np.ones(len(shingles), bool)
    distinct_mask[1:] = shingles[1:] != shingles[:-1]
    distinct_mask[offsets[:-1][counts > 0]] = True
    return shingles[distinct_mask], lengths_to_offsets(distinct_mask)[offsets]


def _summarise_chunk(width: int, share: float, chunk: pa.RecordBatch) -> Columns:
    shingles, offsets = build_shingle_sets(chunk["text"], width)
    in_slice = shingles >> 32 < int(share * 2**32)
    slices = list_array(
        lengths_to_offsets(in_slice)[offsets], shingles[in_slice].view(np.int64)
    )
    set_ids = mix64(sum_by_item(shingles, offsets)).view(np.int64)
    return chunk["doc_id"], chunk["row_key"], set_ids, np.diff(offsets), slices


def _shingle_chunk(width: int, chunk: pa.RecordBatch) -> Columns:
    shingles, offsets = build_shingle_sets(chunk["text"], width)
    return (
        chunk["set_id"],
        chunk["copies"],
        np.diff(offsets),
        list_array(offsets, shingles.view(np.int64)),
    )


def _join_cell(percent: int, rows: pa.Table) -> Columns:
    is_build_side = rows["block"].to_numpy() == rows["low"].to_numpy()
    probes = (
        None if rows["low"][0] == rows["high"][0] else np.flatnonzero(~is_build_side)
    )
    bucket_tokens = pc.list_flatten(rows["own"]).to_numpy()
    known_labels = rows["known_as"].to_numpy()
    matches = _build_cell(rows, bucket_tokens).join(
        np.flatnonzero(is_build_side), probes, percent
    )
    new_matches = (
        (index, neighbours[known_labels[neighbours] != known_labels[index]])
        for index, neighbours in matches
    )
    labels, links = _find_connected_components(rows, new_matches)
    has_links = links > 0
    return rows["set_id"].to_numpy()[has_links], labels[has_links], links[has_links]


def _link_to_anchor(percent: int, rows: pa.Table) -> Columns:
    labels, _ = _find_connected_components(
        rows, _build_cell(rows, None).join(np.arange(len(rows)), None, percent)
    )
    buckets, set_ids, anchors = (
        rows[name].to_numpy() for name in ("home", "set_id", "anchor")
    )
    is_anchored = labels == labels[set_ids == anchors]
    return buckets[is_anchored], set_ids[is_anchored], anchors[is_anchored]


def _build_cell(rows: pa.Table, bucket_tokens: np.ndarray | None) -> Cell:
    offsets = lengths_to_offsets(pc.list_value_length(rows["tokens"]).to_numpy())
    return Cell(
        pc.list_flatten(rows["tokens"]).to_numpy(),
        offsets,
        rows["size"].to_numpy(),
        bucket_tokens,
    )


def _find_connected_components(
    rows: pa.Table, matches: Iterable[tuple[int, np.ndarray]]
) -> tuple[np.ndarray, np.ndarray]:
    """For each set in a cell, return its component's minimum set id and the document count of its matching sets."""
    labels = rows["set_id"].to_numpy().copy()
    doc_counts = rows["copies"].to_numpy()
    links = np.zeros(len(rows), np.int64)
    for index, neighbours in matches:
        links[index] += doc_counts[neighbours].sum()
        links[neighbours] += doc_counts[index]
        labels_to_merge = labels[np.append(neighbours, index)]
        if labels_to_merge.min() < labels_to_merge.max():
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return labels, links
