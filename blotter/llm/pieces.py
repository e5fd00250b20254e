"""SentencePiece BPE encoding and decoding, validated against the sentencepiece library."""

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from blotter.errors import BlotterError, ConfigurationError
from blotter.llm import batches
from blotter.llm.batches import bounds_of, pack, is_utf8_start_byte, unpack
from blotter.llm.corpus import doc_id, sanitised_text
from blotter.llm.merges import GONE, UNKNOWN, MergeTable

MODEL_FOLDER_VARIABLE = "TOKENIZER_DIR"
DEFAULT_MODEL = "piece_bpe_32k.model"
# The symbol SentencePiece uses to represent a space.
SPACE_MARKER = "▁"

# Any normalisation changes this text: it has extra spaces, a ligature, a capital and a tab.
_NORMALISATION_PROBE = "  ﬁ A\t "
# No piece contains this character, so it stops the library's leading space merging with the text.
_BARRIER = "\0"
_VALIDATION_BATCH_SIZE = 20_000
_DECODE_BATCH_SIZE = 256
# Capacity of each worker's LRU cache of encoded segments, in bytes of segment text.
# The keys are rehashed for every batch, so caching rarer segments costs more than merging them.
CACHE_BYTES = batches.BATCH_BYTES // 2


class TokenizerMismatchError(BlotterError):
    """Raised when the BPE merger and the sentencepiece library encode a text differently."""


class PieceModel:
    """A SentencePiece model with byte fallback and no normalisation other than a leading space."""

    def __init__(self, serialized: bytes):
        self.library = processor = SentencePieceProcessor(model_proto=serialized)
        all_ids = range(processor.get_piece_size())
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        preserves_text = processor.normalize(
            _NORMALISATION_PROBE
        ) == f" {_NORMALISATION_PROBE}".replace(" ", SPACE_MARKER)
        if not preserves_text or processor.unk_id() in self._byte_ids:
            raise ConfigurationError(
                "The model must have byte fallback and no normalisation"
            )
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        vocab = {
            processor.id_to_piece(piece_id).replace(SPACE_MARKER, " "): piece_id
            for piece_id in all_ids
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        self._merges = MergeTable(
            vocab, [processor.get_score(piece_id) for piece_id in all_ids]
        )
        self._character_ids = np.full(0x110000, UNKNOWN, np.int32)
        self._may_join = np.zeros((256, 256), bool)
        self._may_join[:, ~is_utf8_start_byte(np.arange(256))] = True
        for piece, piece_id in vocab.items():
            if len(piece) == 1:
                self._character_ids[ord(piece)] = piece_id
            utf8 = list(piece.encode())
            self._may_join[utf8[:-1], utf8[1:]] = True
        empty = pa.array([], pa.large_binary())
        self._remembered = {
            is_validated: (empty, empty) for is_validated in (False, True)
        }

    def encode(
        self, texts: pa.Array, check: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text's ids.

        A merge cannot span two bytes that are never adjacent in a piece. Texts are split at those
        boundaries, mostly into words, and each distinct segment is merged once.
        """
        prefixed = pc.binary_join_element_wise(" ", texts, "")
        prefixed = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        utf8, text_offsets = unpack(pc.replace_substring(prefixed, SPACE_MARKER, " "))
        is_boundary = np.ones(len(utf8) + 1, bool)
        is_boundary[1:-1] = ~self._may_join.take(
            utf8[:-1].astype(np.uint16) << 8 | utf8[1:]
        )
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        segments = pack(utf8, segment_offsets).dictionary_encode()
        encoded = self._recall_or_encode(segments.dictionary, check)
        ids, id_offsets = unpack(encoded.take(segments.indices), np.int32)
        return ids, id_offsets[np.searchsorted(segment_offsets, text_offsets)]

    def _recall_or_encode(self, segments: pa.Array, check: bool) -> pa.Array:
        """Return the token ids of distinct segments, encoding only the cache misses."""
        cached_segments, cached_ids = self._remembered[check]
        indices = pc.index_in(segments, cached_segments).fill_null(-1).to_numpy().copy()
        is_miss = indices < 0
        new_segments = segments.filter(is_miss)
        new_ids = self._encode_stretches(new_segments)
        for start in range(
            0, len(new_segments) if check else 0, _VALIDATION_BATCH_SIZE
        ):
            batch_slice = slice(start, start + _VALIDATION_BATCH_SIZE)
            self._check(new_segments[batch_slice], new_ids[batch_slice])

        is_unused = np.ones(len(cached_segments), bool)
        is_unused[indices[~is_miss]] = False
        indices[is_miss] = len(cached_segments) + np.arange(len(new_segments))
        ids = pa.concat_arrays([cached_ids, new_ids]).take(indices)
        recent_segments = pa.concat_arrays(
            [segments, cached_segments.filter(is_unused)]
        )
        recent_ids = pa.concat_arrays([ids, cached_ids.filter(is_unused)])
        num_retained = np.searchsorted(
            unpack(recent_segments)[1][1:], CACHE_BYTES, "right"
        )
        self._remembered[check] = (
            recent_segments[:num_retained],
            recent_ids[:num_retained],
        )
        return ids

    def _encode_stretches(self, segments: pa.Array) -> pa.Array:
        utf8, offsets = unpack(segments)
        is_start_byte = is_utf8_start_byte(utf8)
        char_offsets = bounds_of(is_start_byte)
        symbols = self._character_ids[batches.code_points(utf8.tobytes().decode())]
        ids_by_byte = self._merges.apply(symbols, char_offsets[offsets])[
            char_offsets[1:] - 1
        ]
        needs_fallback = ids_by_byte == UNKNOWN
        ids_by_byte[needs_fallback] = self._byte_ids[utf8[needs_fallback]]
        has_id = needs_fallback | (is_start_byte & (ids_by_byte != GONE))
        return pack(ids_by_byte[has_id].astype(np.int32), bounds_of(has_id)[offsets])

    def _check(self, segments: pa.Array, actual: pa.Array) -> None:
        texts = [
            _BARRIER + text for text in segments.cast(pa.large_string()).to_pylist()
        ]
        prefix_length = len(self.library.encode(_BARRIER))
        reference_ids = [
            ids[prefix_length:] for ids in self.library.encode(texts, num_threads=1)
        ]
        flat_ids = np.fromiter(chain.from_iterable(reference_ids), np.int32)
        expected = pack(flat_ids, bounds_of([len(ids) for ids in reference_ids]))
        mismatches = segments.filter(pc.not_equal(actual, expected))
        if len(mismatches):
            raise TokenizerMismatchError(
                f"The library encodes {mismatches[0].as_py()[:80]} differently"
            )

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of token ids with the sentencepiece library."""
        return [
            self.library.decode(row.values.to_numpy().tolist()) or "" for row in ids
        ]


@lru_cache(maxsize=2)
def piece_model(serialized: bytes) -> PieceModel:
    """Load a model from bytes, cached so that each worker builds it once for all of its tasks."""
    return PieceModel(serialized)


def read_model(path: str | None = None) -> bytes:
    """Read the model file at ``path``, by default ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``.

    The bytes are shipped in the task closure, so executors do not need a copy of the file.
    """
    if path is None and MODEL_FOLDER_VARIABLE not in os.environ:
        raise ConfigurationError(
            f"Name a SentencePiece model or set {MODEL_FOLDER_VARIABLE}"
        )
    return Path(
        path or f"{os.environ[MODEL_FOLDER_VARIABLE]}/{DEFAULT_MODEL}"
    ).read_bytes()


def encode(
    docs: DataFrame,
    model_path: str | None = None,
    *,
    check: bool = True,
    decoded: bool = False,
) -> DataFrame:
    """Encode each row's full text, returning ``doc_id`` and token ``ids`` without BOS or EOS.

    A null or empty text has no tokens. Null document ids and duplicate rows are preserved, and
    empty input gives an empty result.

    Args:
        check: Validate every merged segment against the sentencepiece library and fail on a
            mismatch. This catches non-BPE models and models with user-defined symbols.
        decoded: Add a ``decoded`` column with the round-tripped text, computed in the same pass.
    """
    serialized = read_model(model_path)

    def encode_batch(batch: pa.RecordBatch) -> dict:
        model = piece_model(serialized)
        flat_ids, offsets = model.encode(batch["text"], check)
        ids = pa.ListArray.from_arrays(offsets, flat_ids)
        columns = {"doc_id": batch["doc_id"], "ids": ids}
        return columns | {"decoded": model.decode(ids)} if decoded else columns

    schema = "doc_id long, ids array<int>" + (", decoded string" if decoded else "")
    return batches.map_texts(
        docs.select(doc_id(), sanitised_text()), encode_batch, schema
    )


def decode(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode each row's token ``ids``, returning ``doc_id`` and ``text``.

    Null token ids are skipped and a null list gives an empty text. Out-of-vocabulary ids fail.
    """
    serialized = read_model(model_path)

    def decode_partition(
        input_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for input_batch in input_batches:
            for batch in pa.table(input_batch).to_batches(_DECODE_BATCH_SIZE):
                texts = pa.array(
                    piece_model(serialized).decode(batch["ids"]), pa.string()
                )
                yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})

    batches.distribute_library(encoded.sparkSession)
    ids = F.coalesce(F.array_compact(F.col("ids").cast("array<int>")), F.array())
    return encoded.select(doc_id(), ids.alias("ids")).mapInArrow(
        decode_partition, "doc_id long, text string"
    )
