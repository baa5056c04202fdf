"""Tokenize text with the ``tokenizers`` library, caching the token ids of each distinct word.

The library spends most of its time on pre-tokenization and bookkeeping, which it repeats for
every occurrence of a word. This module splits texts at boundaries that no token can span,
tokenizes only the distinct pieces, and looks up the ids for each occurrence.
"""

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from finishline.errors import FinishlineError
from finishline.llm.batches import lengths_to_offsets, concat_ranges, slice_batches

# Token ids are serialized as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_SLICE_BYTES = 2 * 2**20
_CACHE_BYTES = 28 * 2**20
# Unicode noncharacter that delimits pieces joined into a single tokenizer input.
_SEPARATOR = chr(0xFDD0)
_PIECES_PER_CALL = 128

_PUNCTUATION = b"!#$%&*,.:;?"
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_SPACE_STEMS = b"\xc2\x9a\xa0\x80\x81"
_PROBE_TEXT = (
    "It's 42, isn't it?\n\n  A.B:c; x*y&z\N{NO-BREAK SPACE} \n end!\r\nÉté ΟΔΟΣ "
    "\N{COMBINING ACUTE ACCENT}a 中文\N{IDEOGRAPHIC SPACE} b\N{EM SPACE} \t1.5% #1 $2 "
)


@dataclass(frozen=True)
class Encoding:
    """A tokenizer and its end-of-document token id.

    ``shared`` is a broadcast dictionary containing the tokenizer definition. Each Python worker
    reuses it across tasks and stores its cache in it. The library never fully frees a tokenizer's
    memory, so building one per task would leak memory.
    """

    shared: Broadcast
    end_id: int
    cuts_words: bool

    @property
    def definition(self) -> str:
        return self.shared.value["definition"]

    def encode_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Tokenize the ``text`` column, yielding each batch slice with its ids and offsets."""
        if "cache" not in self.shared.value:
            self.shared.value["cache"] = _PieceCache(self.definition)
        cache = self.shared.value["cache"]
        for batch in slice_batches(batches, max_bytes=_SLICE_BYTES):
            pieces, piece_offsets = _split_texts(batch["text"], self.cuts_words)
            ids, offsets = cache.encode(pieces)
            offsets = offsets[piece_offsets]
            ids = np.insert(ids, offsets[1:], self.end_id)
            yield batch, ids, offsets + np.arange(len(offsets))


def load_encoding(
    spark: SparkSession, file: str, end_id: int, folder: str | None = None
) -> Encoding:
    """Load a tokenizer JSON file from ``folder``, which defaults to ``TOKENIZER_DIR``.

    Only the driver needs the file. Token ids match ``encode(text, add_special_tokens=False)``.
    If splitting at word boundaries is unsafe for the tokenizer, texts are encoded whole.
    """
    path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), file)
    if not path.is_file():
        raise FinishlineError(
            f"no tokenizer at {path}; pass its folder or set TOKENIZER_DIR"
        )
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    broadcast = spark.sparkContext.broadcast({"definition": tokenizer.to_str()})
    return Encoding(broadcast, end_id, _is_split_safe(tokenizer))


def _is_split_safe(tokenizer: Tokenizer) -> bool:
    """Check that splitting preserves tokenization of boundary edge cases and all added tokens."""

    def tokenize(text: str) -> list[tuple[int, bool]]:
        encoded = tokenizer.encode(text, add_special_tokens=False)
        word_ids = encoded.word_ids
        return [
            (id_, word != prev)
            for id_, word, prev in zip(encoded.ids, word_ids, [-1, *word_ids])
        ]

    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    probe = _PROBE_TEXT + "".join(f"a{token} b " for token in added_tokens)
    pieces, _ = _split_texts(pa.array([probe]), at_words=True)
    return tokenize(probe) == [
        token for piece in pieces.to_pylist() for token in tokenize(piece)
    ]


def _split_texts(texts: pa.Array, at_words: bool) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of pieces and return it with each text's offset into it.

    With ``at_words``, split before a space or line feed that follows a visible character, and
    before punctuation that follows an ASCII letter.
    """
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]

    is_boundary = np.zeros(len(data) + 1, bool)
    if at_words:
        space_flag, punctuation_flag = 1, 2
        start_table, end_table = np.zeros((2, 256), np.uint8)
        start_table[list(b" \n")], start_table[list(_PUNCTUATION)] = (
            space_flag,
            punctuation_flag,
        )
        end_table[ord("!") :] = space_flag
        end_table[
            [byte for byte in range(128) if chr(byte).isalpha()]
        ] |= punctuation_flag
        raw = data.tobytes()
        start_flags = np.frombuffer(raw.translate(start_table), np.uint8)
        end_flags = np.frombuffer(raw.translate(end_table), np.uint8)
        is_boundary[1:-1] = start_flags[1:] & end_flags[:-1]
        is_boundary[2:] &= np.logical_and.reduce(
            [data[:-1] != byte for byte in _SPACE_STEMS]
        )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    pieces = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return pieces, np.searchsorted(boundaries, offsets)


class _PieceCache:
    """Per-worker cache that maps text pieces to token ids. It is cleared when full."""

    def __init__(self, definition: str):
        self._definition, self._plain = definition, None
        self._divided = Tokenizer.from_str(definition)
        self._divided.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
        self._clear()

    def encode(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._pieces.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._clear()
        dict_array = pieces.dictionary_encode()
        # Building the hash table on the batch's distinct pieces is cheaper than on the whole cache.
        matches = (
            pc.index_in(self._pieces, dict_array.dictionary).fill_null(-1).to_numpy()
        )
        slots = np.full(len(dict_array.dictionary), -1)
        slots[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = np.flatnonzero(slots < 0)
        slots[misses] = len(self._pieces) + np.arange(len(misses))
        self._learn(dict_array.dictionary.take(misses))

        codes = dict_array.indices.to_numpy()
        starts = self._offsets[slots]
        lengths = (self._offsets[slots + 1] - starts)[codes]
        return self._ids[concat_ranges(starts[codes], lengths)], lengths_to_offsets(
            lengths
        )

    def _clear(self) -> None:
        self._pieces = pa.array([], pa.large_string())
        self._ids, self._offsets = np.empty(0, ID_TYPE), np.zeros(1, np.int64)

    def _learn(self, pieces: pa.Array) -> None:
        id_batches = map(
            self._ids_and_dividers, batched(pieces.to_pylist(), _PIECES_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(id_batches), ID_TYPE)
        is_separator = ids == self._divided.token_to_id(_SEPARATOR)
        ends = len(self._ids) + np.flatnonzero(is_separator) - np.arange(len(pieces))
        self._pieces = pa.concat_arrays([self._pieces, pieces])
        self._ids = np.concatenate([self._ids, ids[~is_separator]])
        self._offsets = np.concatenate([self._offsets, ends])
        # Arrow's memory pool would otherwise retain every previous copy of the pieces array.
        pa.default_memory_pool().release_unused()

    def _ids_and_dividers(self, pieces: tuple[str, ...]) -> list[int]:
        """Tokenize the pieces, appending the separator id after each one."""
        joined = _SEPARATOR.join(pieces) + _SEPARATOR
        if joined.count(_SEPARATOR) == len(pieces):
            return _ids(self._divided, joined)
        self._plain = self._plain or Tokenizer.from_str(self._definition)
        separator_id = self._divided.token_to_id(_SEPARATOR)
        return [
            id_ for piece in pieces for id_ in (*_ids(self._plain, piece), separator_id)
        ]


def _ids(tokenizer: Tokenizer, text: str) -> list[int]:
    # Disable tokenizer parallelism because Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
