"""Vectorized shingling, MinHash and Jaccard similarity for weighted sets of word shingles."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from blotter.llm.batches import bounds_of, pack, splitmix64_mix, unpack

# Word characters are ASCII letters, ASCII digits and all non-ASCII characters.
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_NON_WORD_TO_SPACE = np.where(_IS_WORD_BYTE, np.arange(256), ord(" ")).astype(np.uint8)
_SAMPLING_BATCH_SIZE = 256
# Weights are stored as float32; rounding error must not drop a pair exactly at the threshold.
TOLERANCE = 1e-6


class Postings(NamedTuple):
    """One entry per distinct shingle in each text: hash, constant 1, row index and frequency."""

    keys: np.ndarray
    values: np.ndarray
    rows: np.ndarray
    counts: np.ndarray


def shingle_postings(texts: pa.ChunkedArray, shingle_size: int) -> Postings:
    """Build postings for shingles of ``shingle_size`` lowercase words. A shorter text is one shingle."""
    utf8, byte_offsets = unpack(pc.utf8_lower(texts))
    tokens = pc.ascii_split_whitespace(
        pack(_NON_WORD_TO_SPACE[utf8], byte_offsets).view(pa.large_string())
    )
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word).dictionary_encode()
    rows = tokens.value_parent_indices().filter(is_word).to_numpy()
    vocabulary = words.dictionary.view(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
    hashes = hashes[words.indices.to_numpy()]

    positions = np.arange(len(rows))
    word_offsets = bounds_of(np.bincount(rows))
    remaining_words = word_offsets[rows + 1] - positions
    keys = hashes
    for shift in range(1, shingle_size):
        keys = splitmix64_mix(keys) + np.roll(hashes, -shift) * (
            remaining_words > shift
        )
    is_shingle = (remaining_words >= shingle_size) | (positions == word_offsets[rows])
    keys, rows = keys[is_shingle], rows[is_shingle]

    for row_keys in np.split(keys, bounds_of(np.bincount(rows))):
        row_keys.sort()
    is_run_start = np.ones(len(keys), bool)
    is_run_start[1:] = (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1])
    starts = np.flatnonzero(is_run_start)
    return Postings(
        keys[starts],
        np.ones_like(starts),
        rows[starts],
        np.diff(starts, append=len(keys)),
    )


def weighted_minhash(
    keys: np.ndarray, weights: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Compute a weighted MinHash signature of length ``num_hashes``.

    Two sets match at each position with probability equal to their weighted Jaccard similarity.
    Implements Ioffe's "Improved Consistent Sampling, Weighted Minhash and L1 Sketching" (2010),
    deriving the random variables r, c and beta from a hash of the key and the signature position.
    """
    hash_idx = np.arange(num_hashes)
    seeds = splitmix64_mix(hash_idx.astype(np.uint64) + np.uint64(1))[:, None]
    min_log_a = np.full(num_hashes, np.inf)
    signature = np.zeros(num_hashes, np.uint64)
    for start in range(0, len(keys), _SAMPLING_BATCH_SIZE):
        batch = slice(start, start + _SAMPLING_BATCH_SIZE)
        bits = splitmix64_mix(keys[batch] ^ seeds)
        uniform = (bits.view(np.uint16).astype(np.float32) + 0.5) * 2.0**-16
        r = -np.log(uniform[:, 0::4] * uniform[:, 1::4])
        c = -np.log(uniform[:, 2::4] * uniform[:, 3::4])
        beta = splitmix64_mix(bits).astype(np.uint16).astype(np.float32) * 2.0**-16
        t = np.floor(np.log(weights[batch]) / r + beta)
        log_a = np.log(c) - r * (t - beta + 1)
        min_idx = log_a.argmin(axis=1)
        candidates = bits[hash_idx, min_idx] + t[hash_idx, min_idx].astype(
            np.int64
        ).view(np.uint64)
        signature = np.where(
            log_a[hash_idx, min_idx] < min_log_a, candidates, signature
        )
        min_log_a = np.minimum(min_log_a, log_a[hash_idx, min_idx])
    return signature


def minhash(keys: np.ndarray, num_hashes: int) -> np.ndarray:
    """Compute a MinHash signature of length ``num_hashes``.

    Two sets match at each position with probability equal to their unweighted Jaccard similarity.
    """
    multipliers = splitmix64_mix(np.arange(1, num_hashes + 1, dtype=np.uint64))[
        :, None
    ] | np.uint64(1)
    starts = range(0, len(keys), _SAMPLING_BATCH_SIZE)
    return np.min(
        [
            (keys[n : n + _SAMPLING_BATCH_SIZE] * multipliers).min(axis=1)
            for n in starts
        ],
        axis=0,
    )


def band_keys(signature: np.ndarray, num_bands: int) -> np.ndarray:
    """Split a signature into ``num_bands`` equal LSH bands and return a signed hash for each."""
    return splitmix64_mix(signature).reshape(num_bands, -1).sum(axis=1).view(np.int64)


def find_spanning_edges(tile: pa.Table, threshold: float) -> pa.Table:
    """Return a minimal set of group edges connecting each ``is_stray`` set to all similar sets.

    Similarity is the maximum of the weighted and unweighted Jaccard indices. The weighted index is
    the sum of per-key minimum weights over the sum of per-key maximum weights. The unweighted index
    counts keys, using ``shingles`` as the size of a set before any keys were pooled.
    """
    keys, offsets = unpack(tile["keys"], np.uint64)
    weights = unpack(tile["weights"], np.float32)[0].astype(np.float64)
    codes = pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.intp)
    totals = np.add.reduceat(weights, offsets[:-1])
    sizes = tile["shingles"].to_numpy().astype(np.int64)
    groups = tile["group"].to_numpy().copy()
    edges = []
    query_weights = np.zeros(len(keys))
    for query in np.flatnonzero(tile["is_stray"].to_numpy()):
        query_slice = slice(offsets[query], offsets[query + 1])
        query_weights[codes[query_slice]] = weights[query_slice]
        overlap = np.minimum(query_weights[codes], weights)
        query_weights[codes[query_slice]] = 0
        min_sums = np.add.reduceat(overlap, offsets[:-1])
        num_shared = np.add.reduceat(overlap > 0, offsets[:-1], dtype=np.int64)
        similarity = np.maximum(
            min_sums / (totals + totals[query] - min_sums),
            num_shared / (sizes + sizes[query] - num_shared),
        )
        for other_group in set(groups[similarity >= threshold - TOLERANCE]) - {
            groups[query]
        }:
            edges.append((groups[query], other_group))
            groups[groups == other_group] = groups[query]
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), names=["one", "other"]
    )
