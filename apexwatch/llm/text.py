"""Utilities for processing text in size-bounded chunks within Spark tasks."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

CHUNK_BYTES = 2 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to small chunks of whole texts.

    Nulls become empty strings and invalid UTF-8 becomes U+FFFD. Several copies of each batch are held off-heap,
    so the session's Arrow batch size is set to ``CHUNK_BYTES`` unless it is already configured.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONFIG_KEY, str(CHUNK_BYTES))

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in _iter_chunks(texts)])

    udf = F.arrow_udf(apply_in_chunks, return_type)
    return lambda text: udf(F.make_valid_utf8(text))


def _iter_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    boundaries = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // CHUNK_BYTES)) + 1
    for start, stop in pairwise([0, *boundaries.tolist(), len(texts)]):
        yield texts.slice(start, stop - start).fill_null("")


def list_array(
    values: pa.Array | np.ndarray, lengths: np.ndarray | list[int]
) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` into consecutive lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(lengths)].astype(np.int32), values
    )


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words in order. ``rows`` holds each word's text index, ``codes`` its ``vocabulary`` index."""

    rows: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array
    counts: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into ``WORD_PATTERN`` matches, dictionary-encoded so each distinct word is processed once."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    encoded = tokens.dictionary_encode()
    non_empty = pc.binary_length(tokens).to_numpy() > 0
    rows = pc.list_parent_indices(token_lists).to_numpy()[non_empty]
    return TokenizedTexts(
        rows,
        encoded.indices.to_numpy()[non_empty],
        encoded.dictionary,
        np.bincount(rows, minlength=len(texts)),
    )


def shingle_sets(words: TokenizedTexts, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes.

    A non-empty text with fewer than ``width`` words produces a single shingle.
    """
    vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_pylist()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )

    # Zero-pad each text so that its shingles do not extend into the next one.
    size = len(words.codes) + width * len(words.counts)
    padded = np.zeros(size + width, np.uint64)
    padded[np.arange(len(words.codes)) + width * words.rows] = word_hashes[words.codes]
    window_hashes = np.zeros(size, np.uint64)
    for offset in range(width):
        window_hashes += padded[offset : offset + size]
        window_hashes *= _HASH_MULTIPLIER
        window_hashes ^= window_hashes >> np.uint64(29)

    starts = np.cumsum(words.counts + width) - words.counts - width
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    hashes = window_hashes.view(np.int64)
    return [
        distinct(hashes[start : start + count])
        for start, count in zip(starts, counts, strict=True)
    ]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Sorting is several times faster than the hashing in ``numpy.unique``."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]
