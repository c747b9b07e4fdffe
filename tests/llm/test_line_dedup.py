"""Tests for line and paragraph deduplication. Texts that do not come from the sample tables are synthetic."""

import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from dealhouse.llm.line_dedup import (
    PARAGRAPH,
    UnitConfig,
    normalize_unit,
    deduplicate_units,
)
from dealhouse.llm.queries import read_documents, repeated_lines
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    generate_text,
    load_sample_texts,
)
from tests.support import rows_of, sample_data_dir

TEXT_STRATEGY = st.lists(st.sampled_from(["a", "Bb", ". ", "!", " ", "\n", "。"])).map(
    "".join
)


def find_duplicate_windows(
    texts: dict[int, str], window_size: int
) -> dict[int, list[tuple[int, int, int, int]]]:
    """Find each text's merged spans of duplicate word windows by brute force.

    Each span includes the document ID and offset where its first window originally occurred.
    """
    first_occurrences = {}
    spans_by_doc = {doc_id: [] for doc_id in texts}
    for doc_id, spans in sorted(spans_by_doc.items()):
        words = list(re.finditer(r"\S+", texts[doc_id]))
        normalized_words = [normalize_unit(word[0]) for word in words]
        for i in range(len(words) - window_size + 1):
            start = words[i].start()
            end = words[i + window_size - 1].end()
            first_occurrence = first_occurrences.setdefault(
                tuple(normalized_words[i : i + window_size]), (doc_id, start)
            )
            if first_occurrence == (doc_id, start):
                continue
            if spans and start < spans[-1][1]:
                start, _, *first_occurrence = spans.pop()
            spans.append((start, end, *first_occurrence))
    return spans_by_doc


def test_removes_duplicate_lines_and_reports_original_offsets(spark):
    corpus = documents(
        spark,
        [
            (2, "𝔘ber\n  THE  ﬁrst line\r\nok\nown line\nown line"),
            (1, "ok\nThe first line"),
        ],
    )
    assert rows_of(deduplicate_units(corpus, UnitConfig(min_chars=5))) == [
        (1, "ok\nThe first line", []),
        (2, "𝔘ber\nok\nown line\n", [(5, 23, 1, 3), (35, 43, 2, 26)]),
    ]


def test_deduplicates_paragraphs_by_priority(spark):
    rows = [(1, "one\ntwo\n \n\nthree", None), (2, "three\nfour\n\none two", 5)]
    corpus = documents(spark, rows, "doc_id bigint, text string, tier int")
    result = deduplicate_units(
        corpus, UnitConfig(PARAGRAPH, min_chars=1), priority="tier"
    )
    assert rows_of(result, "doc_id", "text") == [(1, "three"), (2, rows[1][1])]


def test_keeps_one_copy_of_line_shared_by_all_documents(spark, as_if_large):
    corpus = spark.range(5000).selectExpr(
        "id AS doc_id", r"concat('all rights reserved\n', id) AS text"
    )
    result = deduplicate_units(corpus, UnitConfig(min_chars=10))
    assert rows_of(result.filter("text != string(doc_id)"), "doc_id") == [(0,)]
    assert result.count() == 5000


def test_line_dedup_matches_brute_force_on_sample(spark):
    seen, expected = set(), []
    for doc_id, text in sorted(load_sample_texts().items()):
        deduplicated_text = ""
        for line in text.splitlines(keepends=True):
            unit = normalize_unit(line)
            deduplicated_text += "" if len(unit) >= 30 and unit in seen else line
            seen.add(unit)
        expected.append((doc_id, deduplicated_text))
    result = deduplicate_units(
        read_documents(spark, sample_data_dir("sf0.01")), UnitConfig(passage_chars=None)
    )
    assert rows_of(result, "doc_id", "text") == expected


def test_removes_duplicate_passage_within_line_but_keeps_short_sentence(spark):
    passage = "One two three. Four! Five six seven eight. "
    corpus = documents(
        spark,
        [
            (1, f"First. {passage}Thanks."),
            (2, f"Thanks. Other. {passage.upper()}End.\nNext"),
        ],
    )
    assert rows_of(
        deduplicate_units(corpus, UnitConfig(passage_chars=20)).filter("doc_id = 2")
    ) == [(2, "Thanks. Other. End.\nNext", [(15, 15 + len(passage), 1, 7)])]


def test_removes_duplicate_short_lines_only_when_they_form_a_passage(spark):
    passage = "".join(f"short line {i}\n" for i in range(20))
    corpus = documents(
        spark,
        [
            (1, f"One\n{passage}End"),
            (2, f"Two\n{passage}Stop"),
            (3, "short line 3\nshort line 4\n"),
        ],
    )
    assert rows_of(deduplicate_units(corpus)) == [
        (1, f"One\n{passage}End", []),
        (2, "Two\nStop", [(4, 4 + len(passage), 1, 4)]),
        (3, "short line 3\nshort line 4\n", []),
    ]


def test_detects_duplicate_passage_regardless_of_line_breaks_between_sentences(spark):
    rows = [
        (1, "One two.\n\nThree four.\nFive six."),
        (2, "Own. One two. Three four.\nFive six.\nEnd"),
    ]
    result = deduplicate_units(documents(spark, rows), UnitConfig(passage_chars=20))
    assert rows_of(result.filter("doc_id = 2"), "text") == [("Own. \nEnd",)]


def test_removes_long_duplicate_passage_starting_mid_sentence(spark):
    passages = [
        generate_text(1, 51),
        f"{generate_text(2, 30)}. {generate_text(3, 30)}",
        f"{generate_text(4, 9)}. {generate_text(5, 40)}. {generate_text(6, 9)}",
    ]
    passages.append(short_passage := generate_text(7, 49))
    texts = {
        n: f"Before{n} {passage} after{n}." for n, passage in enumerate(passages * 3)
    }
    result = deduplicate_units(documents(spark, texts.items()))
    assert dict(rows_of(result, "doc_id", "removed")) == find_duplicate_windows(
        texts, 51
    )
    deduplicated_texts = [text for _, text in rows_of(result, "doc_id", "text")]
    assert deduplicated_texts[4:8] == [
        "Before4  after4.",
        "Before5  after5.",
        "Before6  after6.",
        f"Before7 {short_passage} after7.",
    ]


@pytest.mark.parametrize("width", [7, 50])
def test_overlapping_and_periodic_passages_match_brute_force(spark, as_if_large, width):
    rng, texts = random.Random(width), {}
    source_words = f"{generate_text(1, 200)} 𝔘ber ﬁrst a¨b {'la ' * 70} {generate_text(2, 100)} {'do re mi ' * 30}".split()
    for doc_id in rng.sample(range(1000), 60):
        starts = rng.choices(range(len(source_words)), k=rng.randrange(4))
        words = [
            word
            for start in starts
            for word in source_words[start : start + rng.randrange(130)]
        ]
        text = "".join(
            word + rng.choice([" ", "  ", "\n", "\u00a0", "\u3000"]) for word in words
        )
        texts[doc_id] = text.upper() if doc_id % 3 else text
    windows_only_config = UnitConfig(
        min_chars=10**6, passage_chars=10**6, passage_words=width
    )
    result = deduplicate_units(documents(spark, texts.items()), windows_only_config)
    assert dict(rows_of(result, "doc_id", "removed")) == find_duplicate_windows(
        texts, width
    )


@given(TEXT_STRATEGY, st.integers(0, 9), st.integers(1, 9))
def test_unit_spans_are_distinct_and_match_normalized_text(
    text, min_chars, passage_chars
):
    units = list(UnitConfig(min_chars=min_chars, passage_chars=passage_chars).of(text))
    assert len({(start, normalized) for start, _, normalized in units}) == len(units)
    for start, end, normalized in units:
        assert "".join(text[start:end].lower().split()) == normalized.replace(" ", "")
        assert len(normalized) >= max(min(min_chars, passage_chars), 1)


def test_line_and_passage_dedup_matches_brute_force_on_sample(spark):
    seen = set()
    expected = []
    duplicate_spans = find_duplicate_windows(load_sample_texts(), 50)
    for doc_id, text in sorted(load_sample_texts().items()):
        removed_offsets = {
            offset
            for start, end, _, _ in duplicate_spans[doc_id]
            for offset in range(start, end)
        }
        for start, end, unit in UnitConfig().of(text):
            removed_offsets.update(range(start, end) if unit in seen else ())
            seen.add(unit)
        expected.append(
            (
                doc_id,
                len(removed_offsets),
                "".join(
                    char
                    for offset, char in enumerate(text)
                    if offset not in removed_offsets
                ),
            )
        )
    assert (
        rows_of(
            repeated_lines(spark, sample_data_dir("sf0.01")),
            "doc_id",
            "n_removed_chars",
            "text",
        )
        == expected
    )


def test_handles_edge_case_rows(spark):
    result = deduplicate_units(create_edge_case_documents(spark)).collect()
    assert len(result) == len(EDGE_CASE_ROWS)
    assert [(row.doc_id, row.text) for row in result if row.removed] == [(None, "")]
    assert LONG_TEXT in [row.text for row in result]
    assert deduplicate_units(documents(spark, [])).collect() == []
