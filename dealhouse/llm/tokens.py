"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import os
import string
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyarrow import compute
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from dealhouse.functions.columns import alias_expressions
from dealhouse.llm.batches import (
    IS_SPACE,
    TextBuffer,
    as_text_buffer,
    binary_column,
    find_runs,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    release_memory,
    slices,
)
from dealhouse.llm.documents import UTF8

ID_TYPE = np.dtype("<u4")

_SLICES_PER_DICTIONARY = 64
_WORDS_PER_CALL = 256
_IS_ALPHANUMERIC = np.isin(
    np.arange(256), list((string.ascii_letters + string.digits).encode())
)
_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))

# A batch of document ids with either their texts, or their flattened token ids and per-document offsets.
_Slice = tuple[pa.Array, TextBuffer]
_Encoded = tuple[pa.Array, np.ndarray, np.ndarray]


def tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path to ``filename`` in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def tokenize_and_chunk(
    documents: DataFrame, tokenizer_file: str, max_tokens: int, eos_token_id: int
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id``, and split into chunks of ``max_tokens``; the last may be shorter.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset), ``length`` and ``ids`` (little-endian
    uint32). An empty text produces one chunk with only ``eos_token_id``; duplicate rows produce duplicate chunks.
    ``tokenizer_file`` is in the ``tokenizers`` library format and only needs to exist on the driver.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = _encode_by_words if _ignores_whitespace(tokenizer) else _encode_whole
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Copy the document ids, since a view would keep the whole batch in memory.
        parts = (
            (pa.concat_arrays([batch["doc_id"][row_slice]]), texts)
            for batch in batches
            for row_slice, texts in slices(batch["utf8"])
        )
        for encoded in encode(broadcast_tokenizer.value, parts):
            yield _chunk_token_ids(encoded, max_tokens, eos_token_id)
        release_memory()

    texts = documents.select(
        *alias_expressions(doc_id="CAST(doc_id AS bigint)", utf8=UTF8)
    )
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def _chunk_token_ids(
    encoded: _Encoded, max_tokens: int, eos_token_id: int
) -> pa.RecordBatch:
    doc_ids, token_ids, offsets = encoded
    token_counts = np.diff(offsets) + 1
    chunk_counts = -(-token_counts // max_tokens)
    doc_indices = offsets_to_parent_indices(lengths_to_offsets(chunk_counts))
    chunk_indices = concat_ranges(0, chunk_counts)
    lengths = np.minimum(
        token_counts[doc_indices] - chunk_indices * max_tokens, max_tokens
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": chunk_indices * max_tokens,
            "length": lengths,
            "ids": binary_column(
                np.insert(token_ids, offsets[1:], eos_token_id),
                lengths_to_offsets(lengths) * ID_TYPE.itemsize,
            ),
        }
    )


def _ignores_whitespace(tokenizer: Tokenizer) -> bool:
    """Check whether per-word and whole-text encoding agree on a probe, as they do for tokenizers that drop whitespace."""
    added_tokens = "".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    probe = pa.array(
        [
            f" It's 12.5,\ta  b;c:d\r\n\nwhy?! no...'s \u0301e{added_tokens}x \x0b\x0c".encode()
        ]
    )
    token_ids = (
        next(encode(tokenizer, iter([(probe, as_text_buffer(probe))])))[1]
        for encode in (_encode_by_words, _encode_whole)
    )
    return np.array_equal(*token_ids)


def _encode_whole(tokenizer: Tokenizer, parts: Iterator[_Slice]) -> Iterator[_Encoded]:
    for doc_ids, texts in parts:
        decoded = (text.decode(errors="replace") for text in texts.to_list())
        token_ids = [
            np.array(tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE)
            for text in decoded
        ]
        yield doc_ids, np.concatenate(token_ids), lengths_to_offsets(
            [len(ids) for ids in token_ids]
        )


def _encode_by_words(
    tokenizer: Tokenizer, parts: Iterator[_Slice]
) -> Iterator[_Encoded]:
    """Encode each distinct word once per group of slices, which is several times cheaper than encoding whole texts."""
    while pretokenized := [
        (doc_ids, *_pretokenize(texts))
        for doc_ids, texts in islice(parts, _SLICES_PER_DICTIONARY)
    ]:
        vocabulary = _dictionary_encode_words(
            pa.concat_arrays([words.dictionary for _, words, _ in pretokenized])
        )
        release_memory()
        vocab_token_ids, vocab_offsets = _encode_words(tokenizer, vocabulary.dictionary)
        vocab_indices = vocabulary.indices.to_numpy()
        vocab_token_counts = np.diff(vocab_offsets)
        while pretokenized:
            doc_ids, words, word_offsets = pretokenized.pop(0)
            word_ids = vocab_indices[words.indices.to_numpy()]
            vocab_indices = vocab_indices[len(words.dictionary) :]
            token_counts = vocab_token_counts[word_ids]
            yield doc_ids, vocab_token_ids[
                concat_ranges(vocab_offsets[word_ids], token_counts)
            ], lengths_to_offsets(token_counts)[word_offsets]


def _dictionary_encode_words(words: pa.Array) -> pa.DictionaryArray:
    """Dictionary-encode words using the system memory pool, which frees the large, short-lived hash table immediately."""
    return compute.dictionary_encode(words, memory_pool=pa.system_memory_pool())


def _pretokenize(texts: TextBuffer) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded words, with trailing punctuation split off, and their per-text offsets."""
    is_non_space = ~IS_SPACE[texts.data]
    punctuation_positions = np.flatnonzero(_IS_PUNCTUATION[texts.data])
    words = find_runs(
        is_non_space,
        texts.offsets,
        punctuation_positions[_IS_ALPHANUMERIC[texts.data[punctuation_positions - 1]]],
    )
    return (
        _dictionary_encode_words(
            binary_column(
                texts.data[is_non_space], lengths_to_offsets(words.ends - words.starts)
            )
        ),
        words.offsets,
    )


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> _Encoded:
    """Encode words in space-joined batches, using token offsets to map the token ids back to each word."""
    token_ids = [np.zeros(0, ID_TYPE)]
    token_counts = [np.zeros(0, np.int64)]
    for batch_start in range(0, len(words), _WORDS_PER_CALL):
        word_batch = [
            word.decode(errors="replace")
            for word in words[batch_start : batch_start + _WORDS_PER_CALL].to_numpy(
                False
            )
        ]
        encoding = tokenizer.encode(" ".join(word_batch), add_special_tokens=False)
        word_starts = lengths_to_offsets([len(word) + 1 for word in word_batch])
        token_ids.append(np.array(encoding.ids, ID_TYPE))
        token_counts.append(
            np.diff(
                np.searchsorted([start for start, _ in encoding.offsets], word_starts)
            )
        )
    return np.concatenate(token_ids), lengths_to_offsets(np.concatenate(token_counts))
