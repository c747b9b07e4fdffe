"""An exact self-join of documents on the Jaccard similarity of their word shingles, using signature trees.

1. Deduplicate identical shingle sets.
2. Prune sets that cannot match because too many of their shingles occur in no other set.
3. Assign the rest to small overlapping groups so that every matching pair shares a group (see :mod:`.candidates`).
4. Find and verify the matches in each group with a signature tree (see :mod:`.signature_tree`).
5. If a group is too large for one tree, first join it in overlapping blocks, which connects its near-duplicates in
   linear time. Then compare the members outside its largest component with every block that could contain a match.

Shingles are compared by 64-bit hashes, and sets by 128-bit digests.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from dealhouse.functions.columns import alias_expressions
from dealhouse.llm.batches import (
    TextBuffer,
    find_words,
    hash_shingles,
    hash_words,
    list_column,
    lengths_to_offsets,
    run_start_mask,
    slices,
    text_udf,
)
from dealhouse.llm.candidates import (
    merge_components,
    build_candidate_groups,
    assign_representatives,
    find_shared_tokens,
    find_unresolved_members,
)
from dealhouse.llm.documents import DOCUMENT_KEY, select_documents, select_keyed_texts
from dealhouse.llm.signature_tree import find_spanning_edges
from dealhouse.llm.workspace import Workspace, workspace
from dealhouse.operators.components import connected_components
from dealhouse.operators.skew import join_skew_aware
from dealhouse.sources.scratch import materialize

# Fixed overhead added to each set's shingle count, so that a block is bounded in both sets and shingles.
_SET_WEIGHT = 1000

_SUMMARIES = "doc_id bigint, rank bigint, text_hash bigint, size bigint, digest binary, probes array<bigint>"


def jaccard_components(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    block_shingles: int = 2**18,
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Words are split on ASCII whitespace, with A-Z lowercased. A document's set contains its distinct shingles of
    ``shingle_words`` words, or a single shingle of all its words if it has fewer. Two documents match if their
    intersection is at least ``percent`` of their union; a document with no words matches nothing.

    Returns ``doc_id``, ``n_shingles``, ``component_id``, ``is_first`` and ``text_hash`` for each row. ``component_id``
    is the smallest ``doc_id`` in the component, and ``is_first`` flags that document. Duplicate rows of a document get
    the same result. ``block_shingles`` is the approximate capacity of one tree and does not affect the result.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    texts = select_keyed_texts(documents)
    with workspace(documents.sparkSession, "jaccard") as ws:
        summaries = texts.mapInArrow(
            partial(_summarize_sets, shingle_words, percent), _SUMMARIES
        )
        keyed_rows = ws.store(
            summaries.withColumn("serial", F.monotonically_increasing_id())
        )
        sort_key = "struct(rank, text_hash, doc_id)"
        set_aggs = alias_expressions(
            set_id="min(serial)",
            size="min(size)",
            first=f"min({sort_key})",
            probes="any_value(probes)",
        )
        sets = ws.store(keyed_rows.filter("size > 0").groupBy("digest").agg(*set_aggs))

        candidates = _prune_isolated_sets(sets, percent).select(
            "set_id", "size", "first.rank", "first.text_hash"
        )
        # A shuffle hash join avoids sorting the many pruned texts and gives the same plan at any data size.
        candidate_texts = texts.join(
            ws.store(candidates).hint("shuffle_hash"), DOCUMENT_KEY
        ).dropDuplicates(DOCUMENT_KEY)
        shingle_udf = text_udf(partial(_shingle_lists, shingle_words), "array<bigint>")
        shingled = ws.store(
            candidate_texts.select(
                "set_id", "size", shingle_udf("utf8").alias("tokens")
            )
        )
        components = _cluster_sets(
            find_shared_tokens(shingled, percent, ws), percent, block_shingles, ws
        )

        representatives = assign_representatives(sets, components, ws)
        joined = join_skew_aware(
            keyed_rows, representatives, "digest", "serial"
        ).withColumn("first", F.expr(f"coalesce(first, {sort_key})"))
        result_cols = alias_expressions(
            n_shingles="size",
            component_id="first.doc_id",
            is_first=f"first = {sort_key}",
        )
        return materialize(
            joined.select("doc_id", *result_cols, "text_hash"), "jaccard-components"
        )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest ``doc_id``, unchanged, from each component found by :func:`jaccard_components`."""
    return select_documents(
        documents,
        jaccard_components(documents, shingle_words, percent).filter("is_first"),
    )


def _shingle_sets(texts: TextBuffer, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order."""
    words = find_words(texts)
    hashes, offsets = hash_shingles(
        hash_words(texts, words), words.offsets, shingle_words
    )
    sorted_shingles = (
        np.sort(shingles) for shingles in np.split(hashes.view(np.int64), offsets[1:-1])
    )
    return [shingles[run_start_mask(shingles)] for shingles in sorted_shingles]


def _as_lists(sets: list[np.ndarray]) -> pa.Array:
    return list_column(
        np.concatenate(sets), lengths_to_offsets([len(shingles) for shingles in sets])
    )


def _shingle_lists(shingle_words: int, texts: TextBuffer) -> pa.Array:
    return _as_lists(_shingle_sets(texts, shingle_words))


def _summarize_sets(
    shingle_words: int, percent: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each set's size, digest and ``probes``, a sample of its shingles from the low end of the hash range.

    The sampling rate is 1.5 times the fraction of a set's shingles that a match may lack, which is enough to prune
    most unique texts.
    """
    max_probe_hash = min(2**64 * 3 * (100 - percent) // 200, 2**64 - 1) - 2**63
    for batch in batches:
        for row_slice, texts in slices(batch["utf8"]):
            sets = _shingle_sets(texts, shingle_words)
            yield pa.record_batch(
                {
                    **{
                        name: batch[name][row_slice]
                        for name in ("doc_id", *DOCUMENT_KEY)
                    },
                    "size": [len(shingles) for shingles in sets],
                    "digest": [xxh3_128_digest(shingles) for shingles in sets],
                    "probes": _as_lists(
                        [shingles[shingles <= max_probe_hash] for shingles in sets]
                    ),
                }
            )


def _prune_isolated_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Drop sets whose probes alone contain too many unshared shingles to reach the similarity threshold."""
    postings = sets.select("set_id", *alias_expressions(probe="explode(probes)"))
    probe_counts = postings.groupBy("probe").agg(
        *alias_expressions(set_id="min(set_id)", holders="count(*)")
    )
    unshared_counts = (
        probe_counts.filter("holders = 1")
        .groupBy("set_id")
        .agg(*alias_expressions(unshared="count(*)"))
    )
    return sets.join(unshared_counts, "set_id", "left").filter(
        f"100 * coalesce(unshared, 0) <= {100 - percent} * size"
    )


def _cluster_sets(
    shared: DataFrame, percent: int, block_shingles: int, ws: Workspace
) -> DataFrame:
    """Return the connected components (``node``, ``component``) of the sets that have at least one match."""
    members = build_candidate_groups(shared, percent, ws)
    load = f"least((size + {_SET_WEIGHT}) / {block_shingles}, 0.25D)"
    oversized_groups = ws.store(
        members.groupBy("group")
        .agg(*alias_expressions(load=f"sum({load})"))
        .filter("load > 1")
    )

    # In an oversized group, hash each set to two blocks so that the overlap connects near-duplicates across blocks.
    block_ids_sql = ", ".join(
        f"pmod(xxhash64(set_id, {salt}), coalesce(ceil(2 * load), 1))"
        for salt in range(2)
    )
    cell_assignments = join_skew_aware(
        members, oversized_groups, "group", "set_id"
    ).select(
        "group",
        "set_id",
        *alias_expressions(
            component="set_id", cell=f"explode(array_distinct(array({block_ids_sql})))"
        ),
    )
    components = ws.store(
        connected_components(_join_cells(cell_assignments, shared, percent))
    )
    if oversized_groups.isEmpty():
        return components

    unresolved = find_unresolved_members(
        join_skew_aware(members, oversized_groups, "group", "set_id", "left_semi"),
        components,
        ws,
    )
    edges = ws.store(_join_cells(_pair_blocks(unresolved, load), shared, percent))
    return merge_components(components, edges)


def _pair_blocks(unresolved: DataFrame, load: str) -> DataFrame:
    """Assign members to one ``cell`` for each pair of blocks in their group that may contain a missing edge.

    All members of a block have the same ``kind``, a bitmask of ``is_outsider`` and ``is_close``. A missing edge needs
    each flag on at least one endpoint, so two blocks are paired only if the OR of their kinds has both bits set.
    """
    members = unresolved.withColumn(
        "kind", F.expr("2 * int(is_outsider) + int(is_close)")
    )
    block_counts = members.groupBy("group", "kind").agg(
        *alias_expressions(blocks=f"ceil(sum({load}))")
    )
    group_layouts = block_counts.groupBy("group").agg(
        *alias_expressions(
            blocks="map_from_entries(collect_list(struct(kind, blocks)))"
        )
    )
    partner_blocks_sql = """flatten(transform(
        filter(map_keys(blocks), other -> other | kind = 3),
        other -> sequence(bigint(other), 4 * blocks[other] - 1, 4)
    ))"""
    pair_cols = alias_expressions(
        block="4 * pmod(xxhash64(set_id), blocks[kind]) + kind",
        partner=f"explode({partner_blocks_sql})",
    )
    paired = join_skew_aware(members, group_layouts, "group", "set_id").select(
        "group", "set_id", "component", *pair_cols
    )
    return paired.select(
        "group",
        "set_id",
        "component",
        *alias_expressions(cell="xxhash64(sort_array(array(block, partner)))"),
    )


def _join_cells(dealt: DataFrame, shared: DataFrame, percent: int) -> DataFrame:
    """Find edges between matching sets, using one signature tree per ``group`` and ``cell``."""

    def find_cell_edges(cell: pa.Table) -> pa.Table:
        tokens = cell["tokens"].combine_chunks()
        set_ids = cell["set_id"].to_numpy()
        offsets = lengths_to_offsets(tokens.value_lengths().to_numpy())
        sizes = cell["size"].to_pylist()
        component_ids = cell["component"].to_pylist()
        edges = list(
            find_spanning_edges(
                tokens.flatten().to_numpy(), offsets, sizes, component_ids, percent
            )
        )
        src, dst = np.array(edges, np.int64).reshape(-1, 2).T
        return pa.table({"one": set_ids[src], "other": set_ids[dst]})

    return (
        dealt.join(shared, "set_id")
        .groupBy("group", "cell")
        .applyInArrow(find_cell_edges, "one bigint, other bigint")
    )
