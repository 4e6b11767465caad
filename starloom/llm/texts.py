"""Prepare text for NumPy processing: split batches into size-bounded slices, and tokenize and hash words."""

import re
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from starloom.llm.arrays import (
    ODD_MULTIPLIER,
    RaggedArray,
    mix64,
    lengths_to_offsets,
    slice_by_size,
    expand_ranges,
)

SLICE_BYTES = 2**19

# Per-row overhead added to each text's size, so that slices of empty texts are also bounded.
_ROW_BYTES = 256

# Chunk size at which per-character arrays still fit in the CPU cache. Longer texts are processed in chunks that
# end at whitespace.
_CACHED_CHARACTERS = 2**17
_CHUNK_PATTERN = re.compile(rf"(?s).{{1,{_CACHED_CHARACTERS}}}\S*")


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with the empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def digest(text: Column) -> Column:
    """Return the binary SHA-256 digest of a text, for use as a join or deduplication key."""
    return F.unhex(F.sha2(text, 256))


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Split a batch into slices of about `slice_bytes`, without splitting any text.

    Intermediate arrays are many times larger than the text, so a full batch would use too much memory.
    """
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    return (texts[row_slice] for row_slice in slice_by_size(sizes, slice_bytes))


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: DataType | str,
    column: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to slices of a sanitized text column as an Arrow UDF. No other column leaves the JVM."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for text_slice in iter_text_slices(texts, slice_bytes)]
        )

    return F.arrow_udf(apply, return_type)(sanitize_text(column))


def hash_words(texts: pa.Array, verbatim: bool = False) -> RaggedArray:
    """Return a 64-bit hash of each word, where a word is a case-folded sequence of letters, marks and digits.

    With `verbatim`, split on whitespace instead and preserve case and punctuation.
    """
    if verbatim:
        return _hash_verbatim_words(texts)
    chunks_by_row = [_CHUNK_PATTERN.findall(text) for text in texts.to_pylist()]
    chunks = [chunk for row_chunks in chunks_by_row for chunk in row_chunks]
    slices = slice_by_size(
        np.array([len(chunk) for chunk in chunks], np.int64), _CACHED_CHARACTERS
    )
    parts = [_hash_casefolded_words(chunks[chunk_slice]) for chunk_slice in slices]
    offsets = lengths_to_offsets(np.concatenate([part.lengths for part in parts]))
    return RaggedArray(
        np.concatenate([part.values for part in parts]),
        offsets[lengths_to_offsets(list(map(len, chunks_by_row)))],
    )


def _hash_verbatim_words(texts: pa.Array) -> RaggedArray:
    """Hash whitespace-delimited words as raw bytes. Without case folding, there is no need to decode them."""
    word_lists = pc.utf8_split_whitespace(texts)
    lengths = pc.binary_length(word_lists.values).to_numpy().astype(np.int64)
    word_idx = np.flatnonzero(lengths)
    starts, lengths = lengths_to_offsets(lengths)[word_idx], lengths[word_idx]
    padded_bytes = word_lists.values.buffers()[2].to_pybytes() + bytes(8)
    u64_view = np.ndarray(len(padded_bytes) - 7, "<u8", padded_bytes, strides=(1,))
    hashes = [
        _hash_spans(u64_view, starts[part], lengths[part])
        for part in slice_by_size(lengths, _CACHED_CHARACTERS)
    ]
    return RaggedArray(
        np.concatenate(hashes), np.searchsorted(word_idx, word_lists.offsets.to_numpy())
    )


def _hash_spans(
    u64_view: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte spans in 8-byte chunks. `u64_view[i]` is the uint64 that starts at byte offset `i`."""
    chunk_counts = (lengths + 7) >> 3
    span_idx, chunk_idx = expand_ranges(0, chunk_counts)
    bytes_left = (lengths[span_idx] - 8 * chunk_idx).view(np.uint64)
    chunk_values = u64_view[starts[span_idx] + 8 * chunk_idx] << (
        64 - 8 * np.minimum(bytes_left, 8)
    )
    chunk_hashes = mix64(chunk_values + bytes_left * ODD_MULTIPLIER).view(np.int64)
    return np.diff(lengths_to_offsets(chunk_hashes)[lengths_to_offsets(chunk_counts)])


def _hash_casefolded_words(texts: list[str]) -> RaggedArray:
    casefolded = [text.casefold() for text in texts]
    code_points = np.frombuffer(
        " ".join(["", *casefolded, ""]).encode("utf-32-le"), np.uint32
    ).astype(np.intp)
    alphabet = np.flatnonzero(np.bincount(code_points)).tolist()
    symbol_table = np.zeros(alphabet[-1] + 1, np.uint64)
    symbol_table[alphabet] = [
        code + 1 if unicodedata.category(chr(code))[0] in "LMN" else 0
        for code in alphabet
    ]
    symbols = mix64(symbol_table)[code_points]
    is_word_char = symbols != 0
    starts = np.flatnonzero(is_word_char[1:] > is_word_char[:-1]) + 1

    # Polynomial hash over the whole slice. Divide each word's terms by its starting power so position has no effect.
    symbols *= _powers(ODD_MULTIPLIER, len(symbols))
    hashes = (
        np.add.reduceat(symbols, starts)
        * _powers(pow(ODD_MULTIPLIER, -1, 2**64), len(symbols))[starts]
    )
    text_starts = (
        lengths_to_offsets(np.array([len(text) + 1 for text in casefolded], np.int64))
        + 1
    )
    return RaggedArray(
        mix64(hashes).view(np.int64), np.searchsorted(starts, text_starts)
    )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
