"""SpotSigs fingerprints (Theobald, Siddharth and Paepcke, SIGIR 2008), using only built-in Spark functions.

Stopwords are frequent in prose but rare in boilerplate such as menus and banners. A *spot signature* combines an anchor
stopword with the chain of content words that follows it, so a document's signature set represents its main content.
Sets of very different sizes cannot be similar, which is used to prune comparisons and partition the search.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealhouse.functions.columns import alias_expressions
from dealhouse.llm.candidates import (
    merge_components,
    build_candidate_groups,
    assign_representatives,
    find_shared_tokens,
    find_unresolved_members,
)
from dealhouse.llm.documents import RANK, TEXT_HASH, pack_row, unpack_with_results
from dealhouse.llm.workspace import Workspace, workspace
from dealhouse.operators.skew import join_skew_aware
from dealhouse.sources.scratch import materialize

# The most frequent function words of English, German, French and Spanish.
STOPWORDS = (
    *"a an and are as at be by for from has have in is it not of on or that the this to was were with".split(),
    *"als auch auf das dem den der des die ein eine es für im ist mit nicht sich und von zu".split(),
    *"au ce dans de du en est et il la le les ne par pas pour que qui sur un une".split(),
    *"al con del el las lo los no para por se su una y".split(),
)

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class SpotSignatureConfig:
    """Settings for signatures made of an anchor and ``chain`` content words, taken at a stride of ``distance``.

    The ``common_words`` are the anchors. So that lists and other languages also get signatures, the start of the text
    is an anchor too, as is one in ``spare_anchors`` of all other words, sampled by hash (0 disables sampling).
    """

    common_words: Sequence[str] = STOPWORDS
    chain: int = 2
    distance: int = 1
    spare_anchors: int = 16

    def signatures(self, text: Column) -> Column:
        """Return the distinct 64-bit signatures of ``text`` in ascending order, ignoring case and punctuation.

        Null or empty text has no signatures. Any other text without words uses its own hash as its only signature.
        """
        words = F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0)
        word_signatures = _evaluate_once(
            words, lambda tokens: F.when(F.size(tokens) > 0, self._of_words(tokens))
        )
        return F.when(
            text != "", F.coalesce(word_signatures, F.array(F.xxhash64(text)))
        ).otherwise(F.array())

    def _of_words(self, words: Column) -> Column:
        def is_stopword(word: Column) -> Column:
            return word.isin(*self.common_words)

        def build_signatures(content_words: Column) -> Column:
            def hash_chain(anchor: Column, chain_start: Column) -> Column:
                offsets = range(
                    self.distance - 1, self.chain * self.distance, self.distance
                )
                return F.xxhash64(
                    anchor,
                    *(F.get(content_words, chain_start + offset) for offset in offsets),
                )

            def hash_chain_if_sampled(word: Column, index: Column) -> Column:
                return F.when(
                    F.hash(word) % self.spare_anchors == 0, hash_chain(word, index + 1)
                )

            # The n-th stopword, at position p, is preceded by p - n content words.
            stopword_positions = F.array_compact(
                F.transform(words, lambda word, index: F.when(is_stopword(word), index))
            )
            return F.concat(
                F.transform(
                    stopword_positions,
                    lambda position, index: hash_chain(
                        F.get(words, position), position - index
                    ),
                ),
                F.array(hash_chain(F.lit(""), F.lit(0))),
                (
                    F.array_compact(F.transform(content_words, hash_chain_if_sampled))
                    if self.spare_anchors
                    else F.array()
                ),
            )

        return F.sort_array(
            F.array_distinct(
                _evaluate_once(
                    F.filter(words, lambda word: ~is_stopword(word)), build_signatures
                )
            )
        )


def fingerprint(signatures: Column) -> Column:
    """Format the signatures as a space-separated hexadecimal string."""
    return F.array_join(
        F.transform(signatures, lambda signature: F.hex(signature)), " "
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two signature sets, or 1 if both are empty."""
    overlap = F.size(F.array_intersect(left, right))
    return F.coalesce(
        _evaluate_once(
            overlap,
            lambda n_shared: F.try_divide(
                n_shared, F.size(left) + F.size(right) - n_shared
            ),
        ),
        F.lit(1.0),
    )


def length_partition(size: Column, percent: int) -> Column:
    """Return the partition for a set's ``size``. Sets with ``percent`` similarity are in the same or adjacent partitions."""
    return F.floor(F.log(F.greatest(size, F.lit(1))) / math.log(101 / percent)).cast(
        "int"
    )


def compare_texts(
    df: DataFrame,
    other_names: Sequence[str] = (),
    percent: int = 80,
    scheme: SpotSignatureConfig = SpotSignatureConfig(),
) -> DataFrame:
    """Fingerprint each row's ``text`` and compare it with ``<name>_text`` for each name in ``other_names``.

    Adds ``fingerprint``, ``n_signatures`` and ``length_partition``. For each name, also adds ``<name>_fingerprint``,
    ``near_<name>`` (Jaccard similarity) and ``matches_<name>`` (whether it reaches ``percent``, often decided by the
    length filter alone). Identical texts have equal fingerprints and a similarity of 1. Rows are processed independently.
    """
    other_signature_cols = [
        scheme.signatures(F.col(f"{name}_text")).alias(f"{name}_signatures")
        for name in other_names
    ]
    with_signatures = df.select(
        pack_row(),
        scheme.signatures(F.col("text")).alias("signatures"),
        *other_signature_cols,
    )
    signatures = F.col("signatures")
    size = F.size("signatures")
    results = dict(
        fingerprint=fingerprint(signatures),
        n_signatures=size,
        length_partition=length_partition(size, percent),
    )
    for name in other_names:
        other_signatures = F.col(f"{name}_signatures")
        results[f"{name}_fingerprint"] = fingerprint(other_signatures)
        results[f"near_{name}"] = jaccard_similarity(signatures, other_signatures)
        results[f"matches_{name}"] = _is_match(
            signatures, size, other_signatures, F.size(other_signatures), percent
        )
    return unpack_with_results(
        with_signatures.select("row", *alias_expressions(**results)), *results
    )


def spot_classes(
    documents: DataFrame,
    percent: int = 80,
    scheme: SpotSignatureConfig = SpotSignatureConfig(),
) -> DataFrame:
    """Cluster near-duplicate documents, returning ``doc_id``, ``n_signatures`` and ``class_id`` for each row.

    ``class_id`` is the smallest id in a connected component of matches. Two documents match if their Jaccard
    similarity is at least ``percent``; there are no false negatives. Empty texts form one cluster.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    with_signatures = documents.select(
        "doc_id",
        *alias_expressions(
            rank=RANK, text_hash=TEXT_HASH, tokens=scheme.signatures(F.col("text"))
        ),
    )
    key_cols = alias_expressions(
        digest=F.unhex(F.md5(fingerprint(F.col("tokens")))),
        serial="monotonically_increasing_id()",
    )
    with workspace(documents.sparkSession, "spots") as scratch:
        rows = scratch.store(
            with_signatures.select(
                "*", *alias_expressions(size="CAST(size(tokens) AS bigint)"), *key_cols
            )
        )
        first_doc_sql = "min(struct(rank, text_hash, doc_id))"
        aggregations = alias_expressions(
            set_id="min(serial)",
            size="min(size)",
            first=first_doc_sql,
            tokens="any_value(tokens)",
        )
        distinct_sets = scratch.store(rows.groupBy("digest").agg(*aggregations))
        clusters = assign_representatives(
            distinct_sets,
            _match_sets(
                find_shared_tokens(distinct_sets, percent, scratch), percent, scratch
            ),
            scratch,
        )
        output_cols = alias_expressions(n_signatures="size", class_id="first.doc_id")
        return materialize(
            join_skew_aware(rows, clusters, "digest", "serial").select(
                "doc_id", *output_cols
            ),
            "spot-classes",
        )


def _match_sets(
    shared_tokens: DataFrame, percent: int, scratch: Workspace
) -> DataFrame:
    """Return ``node`` and ``component`` for each set that matches another set.

    Sets are blocked by candidate group and by length partition (their own and the next). Each iteration compares a
    few pivots from every unresolved group with its members in other components, then removes the pivots. Early
    iterations connect large clusters of near-duplicates; the pivot count grows eightfold each time for fast convergence.
    """
    partition = length_partition(F.col("size"), percent)
    members = build_candidate_groups(shared_tokens, percent, scratch).withColumn(
        "part", F.explode(F.array(partition, partition + 1))
    )
    members = members.select(
        *alias_expressions(group="xxhash64(group, part)"), "set_id", "size", "is_close"
    )
    components = members.select(
        *alias_expressions(node="set_id", component="set_id")
    ).limit(0)
    for iteration in count():
        unresolved = find_unresolved_members(members, components, scratch)
        if unresolved.isEmpty():
            return components
        is_pivot = F.expr(
            f"is_outsider AND pmod(xxhash64(set_id, {iteration}), outsiders) < {4 * 8**iteration}"
        )
        pivots = unresolved.filter(is_pivot).selectExpr(
            "group", "struct(set_id, size, is_close, component) AS pivot"
        )
        candidates = join_skew_aware(unresolved, pivots, "group", "set_id", "inner")
        candidates = candidates.filter(
            "component != pivot.component AND (is_close OR pivot.is_close)"
        )
        pairs = candidates.filter(
            _passes_length_filter(F.col("size"), F.col("pivot.size"), percent)
        ).select(
            *alias_expressions(
                one="least(set_id, pivot.set_id)",
                other="greatest(set_id, pivot.set_id)",
            )
        )
        pairs = scratch.store(pairs.distinct())
        for join_key, salt_col in ("one", "other"), ("other", "one"):
            pairs = join_skew_aware(
                pairs,
                shared_tokens.toDF(join_key, f"{join_key}_size", f"{join_key}_tokens"),
                join_key,
                salt_col,
            )
        matches = pairs.filter(
            _is_match(
                *map(F.col, ["one_tokens", "one_size", "other_tokens", "other_size"]),
                percent,
            )
        )
        components = scratch.store(
            merge_components(components, scratch.store(matches.select("one", "other")))
        )
        members = unresolved.filter(~is_pivot).select(*members.columns)


def _is_match(
    left: Column, left_size: Column, right: Column, right_size: Column, percent: int
) -> Column:
    """Check whether two sets reach ``percent`` similarity, intersecting them only if they pass the length filter."""
    overlap = F.size(F.array_intersect(left, right)).cast("bigint")
    meets_threshold = (100 + percent) * overlap >= percent * (
        left_size + right_size
    ).cast("bigint")
    return _passes_length_filter(left_size, right_size, percent) & meets_threshold


def _passes_length_filter(
    left_size: Column, right_size: Column, percent: int
) -> Column:
    return 100 * F.least(left_size, right_size).cast("bigint") >= percent * F.greatest(
        left_size, right_size
    ).cast("bigint")


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Referencing it inside a lambda would recompute it per element."""
    return F.transform(F.array(value), func)[0]
