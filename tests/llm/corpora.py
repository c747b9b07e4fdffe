"""Small synthetic test corpora and brute-force reference implementations of the operators."""

import random
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence

import duckdb
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealhouse.operators.frames import create_small_dataframe
from tests.support import rows_of, sample_data_dir

Row = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row rank text_hash utf8 digest size serial cell rate slot path count score shard a.b".split()


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    stop_words = "the of and to in".split()
    return " ".join(
        (
            rng.choice(stop_words)
            if rng.random() < 0.25
            else f"w{rng.randrange(vocab_size)}é"
        )
        for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{seed}y{index}"
    return " ".join(words)


LONG_TEXT = generate_text(1, 120_000)
EDGE_CASE_ROWS: list[Row] = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, generate_text(4, 60)),
    (4, generate_text(4, 60)),
    (5, generate_text(5, 60)),
    (5, generate_text(55, 60)),
    (None, generate_text(4, 60)),
    (None, None),
    (-7, "\x00 ☃ 𝔘 \u00a0 ..."),
    (2**62, LONG_TEXT),
]


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    return create_small_dataframe(spark, rows, schema)


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create a DataFrame from :data:`EDGE_CASE_ROWS`, with extra columns whose names collide with internal ones."""
    return documents(spark, EDGE_CASE_ROWS).select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def load_sample_texts(scale: str = "sf0.01") -> dict[int, str]:
    table = parquet.read_table(f"{sample_data_dir(scale)}/documents.parquet")
    return {
        doc_id: text or ""
        for doc_id, text in zip(table["doc_id"].to_pylist(), table["text"].to_pylist())
    }


def build_near_duplicate_corpus() -> dict[int, str]:
    """Build two clusters near the similarity threshold, a chain with dissimilar ends, and texts sharing boilerplate."""
    base_text = generate_text(1, 200)
    chain = [generate_text(2, 150)]
    for step in range(25):
        chain.append(apply_random_edits(chain[-1], step, 2))
    texts = [
        *(apply_random_edits(base_text, i, i % 7) for i in range(80)),
        *(
            apply_random_edits(f"{base_text} {generate_text(3, 45)}", 100 + i, i % 4)
            for i in range(30)
        ),
        *chain,
        *(f"{generate_text(4, 60)} {generate_text(500 + i, 1 + i)}" for i in range(40)),
    ]
    return dict(zip(random.Random(0).sample(range(1000), len(texts)), texts))


def assert_matches_corpus_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(sql)
        assert (actual.columns, rows_of(actual)) == (
            expected.columns,
            sorted(expected.fetchall()),
        )


def assert_runs_no_python(df: DataFrame, capsys) -> None:
    df.explain()
    assert not re.search("Python|Pandas|Arrow|RDD", capsys.readouterr().out)


def shingle_set(text: str | None, shingle_size: int = 5) -> set[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    return (
        {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, 1))
        }
        if words
        else set()
    )


def find_jaccard_components(
    token_sets: Mapping[int, set], threshold_percent: int = 80
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component, comparing all pairs that share a token."""
    inverted_index = defaultdict(list)
    components = {doc_id: {doc_id} for doc_id in token_sets}
    for doc_id, tokens in token_sets.items():
        for other_id, overlap in Counter(
            other_id for token in tokens for other_id in inverted_index[token]
        ).items():
            if (
                100 * overlap
                >= threshold_percent
                * (len(tokens) + len(token_sets[other_id]) - overlap)
                and other_id not in components[doc_id]
            ):
                merged = components[doc_id] | components[other_id]
                components.update(dict.fromkeys(merged, merged))
        for token in tokens:
            inverted_index[token].append(doc_id)
    return {doc_id: min(members) for doc_id, members in components.items()}


def remove_duplicate_substrings(
    texts: Mapping[int, str | None], min_bytes: int
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    """Remove previously seen byte windows and return each text's removed ranges and remaining bytes."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if (window := data[start : start + min_bytes]) in seen:
                duplicate_mask[start : start + min_bytes] = b"x" * min_bytes
            seen.add(window)
        remaining_bytes = bytes(
            value
            for value, is_duplicate in zip(data, duplicate_mask)
            if not is_duplicate
        )
        results[doc_id] = [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], remaining_bytes
    return results
