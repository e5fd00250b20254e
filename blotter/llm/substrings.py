"""Passage deduplication using content-defined chunking.

A gear hash of the last 16 bytes determines the cut points (Xia et al., "FastCDC", 2016), so an
insertion does not affect cut points further on. Each chunk runs from a cut point to the first one
at least ``min_bytes`` later. Chunks overlap because one starts at every cut point, so two copies
of a passage align without having to resynchronise. A chunk is removed if its digest occurs in an
earlier document or earlier in the same text.
"""

import re
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from blotter.errors import ConfigurationError
from blotter.llm import tallies
from blotter.llm.batches import splitmix64_mix, is_utf8_start_byte, unpack
from blotter.llm.corpus import doc_id, sanitised_text

# About 25 words. A duplicate passage twice this long almost certainly contains a whole chunk.
MIN_CHUNK_BYTES = 160

_WINDOW = 16
_GEAR_TABLE = splitmix64_mix(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)
# One hash in 16 is below this threshold.
_CUT_THRESHOLD = 1 << 12
_LEAST_GAP, _MOST_GAP = 4, 64
_MAX_ID = np.iinfo(np.int64).max
_WORD_BYTES = 32
_REST_OF_WORD = re.compile(rb"\S*\s")

_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, n_chunks long, n_duplicate_chunks long, removed_bytes long, "
    "removed_spans array<struct<start: long, end: long, first_doc_id: long>>, text string"
)


class Chunks(NamedTuple):
    """Parallel arrays of each chunk's digest, document id, row index and byte range in its text."""

    keys: np.ndarray
    values: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def gear_hashes(utf8: np.ndarray) -> np.ndarray:
    """Compute the 16-bit rolling hash ``hash = (hash << 1) + GEAR[byte]`` after each byte."""
    hashes = _GEAR_TABLE[utf8]
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << np.uint16(shift)
    return hashes


def _rolling_reduce(values: np.ndarray, combine: np.ufunc) -> np.ndarray:
    """Compute the rolling minimum or maximum over windows of ``_MOST_GAP`` values."""
    for level in range(_MOST_GAP.bit_length() - 1):
        values = combine(values[: -(1 << level)], values[1 << level :])
    return values


def find_cut_points(utf8: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the text boundary ``offsets`` and the cut points between them, in sorted order.

    A cut is made where the hash is below the threshold or is the minimum of a 64-byte window. The
    latter ensures that highly repetitive text also gets cut points. Cuts never split a character,
    and a cut within three bytes of the previous one is dropped.
    """
    hashes = np.where(
        is_utf8_start_byte(utf8), np.roll(gear_hashes(utf8), 1), np.uint16(0xFFFF)
    )
    # These hash windows overlap the previous text. Zero them so it cannot affect nearby cuts.
    prefix_positions = (offsets[:, None] + np.arange(_WINDOW)).ravel()
    prefix_positions = prefix_positions[prefix_positions < len(utf8)]
    hashes[prefix_positions] = 0
    is_cut = hashes < _CUT_THRESHOLD
    if len(utf8) >= _MOST_GAP:
        rolling_min = np.pad(_rolling_reduce(hashes, np.minimum), _MOST_GAP - 1)
        is_cut |= hashes == _rolling_reduce(rolling_min, np.maximum)
    is_cut[prefix_positions] = False
    cuts = np.flatnonzero(is_cut)
    cuts = cuts[np.diff(cuts, prepend=0) >= _LEAST_GAP]
    return np.sort(np.concatenate([cuts, np.unique(offsets)]))


def _split_into_chunks(block: pa.Table, min_bytes: int) -> Chunks:
    utf8, offsets = unpack(block["text"])
    cuts = find_cut_points(utf8, offsets)
    rows = np.searchsorted(offsets, cuts[:-1], "right") - 1
    fits_in_text = cuts[:-1] + min_bytes <= offsets[rows + 1]
    rows = rows[fits_in_text]
    starts = cuts[:-1][fits_in_text]
    ends = cuts[np.searchsorted(cuts, starts + min_bytes)]
    content = utf8.tobytes()
    chunk_contents = (
        content[start:end] for start, end in zip(starts.tolist(), ends.tolist())
    )
    digests = np.fromiter(
        map(xxhash.xxh3_64_intdigest, chunk_contents), np.uint64, len(starts)
    )
    ids = block["doc_id"].fill_null(_MAX_ID).to_numpy()
    return Chunks(
        digests, ids[rows], rows, starts - offsets[rows], ends - offsets[rows]
    )


def _trim_to_word_boundaries(text: bytes, start: int, end: int) -> tuple[int, int]:
    """Shrink a span to word boundaries where there is whitespace near its ends."""
    if start > 0 and (
        match := _REST_OF_WORD.match(text, start - 1, start + _WORD_BYTES)
    ):
        start = match.end()
    reversed_tail = text[max(end - _WORD_BYTES, 0) : end][::-1]
    if end < len(text) and (match := _REST_OF_WORD.match(reversed_tail)):
        end -= match.end() - 1
    return start, end


def _is_duplicate_within_document(chunks: Chunks) -> np.ndarray:
    """Flag chunks that lie entirely after the first chunk with the same digest in the same row."""
    keys = chunks.keys ^ splitmix64_mix(chunks.rows.astype(np.uint64))
    _, first_ends, inverse = tallies.reduce_by_key(keys, chunks.ends, np.minimum)
    return chunks.starts >= first_ends[inverse]


def _remove_duplicate_chunks(
    block: pa.Table, chunks: Chunks, first_ids: np.ndarray
) -> dict:
    is_duplicate = (first_ids < chunks.values) | _is_duplicate_within_document(chunks)
    duplicates = Chunks(
        *(column[is_duplicate] for column in chunks._replace(values=first_ids))
    )
    is_span_start = np.ones(len(duplicates.rows), bool)
    is_span_start[1:] = (np.diff(duplicates.rows) > 0) | (
        duplicates.starts[1:] > duplicates.ends[:-1]
    )
    merged_spans = (
        duplicates.rows[is_span_start],
        duplicates.starts[is_span_start],
        duplicates.ends[np.roll(is_span_start, -1)],
        duplicates.values[is_span_start],
    )
    texts = block["text"].cast(pa.binary()).to_pylist()
    ids = block["doc_id"].to_pylist()
    spans = [[] for _ in texts]
    for row, start, end, first_id in zip(*(column.tolist() for column in merged_spans)):
        start, end = _trim_to_word_boundaries(texts[row], start, end)
        if start < end:
            spans[row].append(
                (start, end, ids[row] if first_id == _MAX_ID else first_id)
            )
    cleaned_texts = []
    for text, removed_spans in zip(texts, spans):
        offsets = [
            0,
            *(offset for span in removed_spans for offset in span[:2]),
            len(text),
        ]
        cleaned_texts.append(
            b"".join(text[start:end] for start, end in zip(offsets[::2], offsets[1::2]))
        )
    return {
        "doc_id": block["doc_id"],
        "n_bytes": [len(text) for text in texts],
        "n_chunks": np.bincount(chunks.rows, minlength=len(texts)),
        "n_duplicate_chunks": np.bincount(duplicates.rows, minlength=len(texts)),
        "removed_bytes": [
            len(text) - len(cleaned) for text, cleaned in zip(texts, cleaned_texts)
        ],
        "removed_spans": spans,
        "text": cleaned_texts,
    }


def deduplicate_passages(
    docs: DataFrame, min_bytes: int = MIN_CHUNK_BYTES
) -> DataFrame:
    """Remove chunks that occur earlier in the same ``text`` or in a document with a lower id.

    ``removed_spans`` are byte ranges of the original text, trimmed to word boundaries. Each has the
    id of the document that retains its first chunk. A few words may remain at either end of a
    duplicate passage.

    Null text is returned as empty. Text shorter than ``min_bytes`` has no chunks and is unchanged.
    Null ids are ordered last. Rows with the same id count as one document and are not deduplicated
    against each other, so duplicate rows get identical results. Empty input gives empty output.
    """
    if min_bytes < 1:
        raise ConfigurationError("A chunk needs at least one byte")
    return tallies.map_blocks_with_totals(
        docs.select(doc_id(), sanitised_text()),
        blocks=tallies.count_blocks(docs),
        spread_by=["doc_id", "text"],
        tally=partial(_split_into_chunks, min_bytes=min_bytes),
        combine=np.minimum,
        finish=_remove_duplicate_chunks,
        schema=_RESULT_SCHEMA,
    )
