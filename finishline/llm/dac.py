"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for unsigned 32-bit integers.

Each value is split into chunks, least significant bits first. Level 0 stores the first chunk of
every value, level 1 the second chunk of those that have one, and so on. Each level has a
continuation bitmap, and the number of set bits before a value is its index in the next level.
A rank directory provides that count in constant time, allowing random access to single values.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, batched

import numpy as np

from finishline.llm.batches import lengths_to_offsets

CHUNK_BITS = (8, 4, 4, 8, 8)
# Number of 64-bit bitmap words covered by each rank directory entry.
_WORDS_PER_COUNT = 4
_WORD = np.dtype("<u8")
_COUNT = np.dtype("<u4")


@dataclass(frozen=True)
class Level:
    """The chunks, continuation bitmap and rank directory of one encoding level."""

    bits: int
    chunks: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray

    @classmethod
    def of(cls, bits: int, chunks: np.ndarray, has_next: np.ndarray) -> "Level":
        if bits == 4:
            chunks = _pad_to_multiple(chunks, 2)
            chunks = chunks[0::2] | (chunks[1::2] << 4)
        bitmap = _pad_to_multiple(
            np.packbits(has_next, bitorder="little"), 8 * _WORDS_PER_COUNT
        ).view(_WORD)
        counts = np.bitwise_count(bitmap).reshape(-1, _WORDS_PER_COUNT).sum(axis=1)
        return cls(bits, chunks, bitmap, lengths_to_offsets(counts)[:-1].astype(_COUNT))

    def chunks_at(self, indices: np.ndarray) -> np.ndarray:
        if self.bits == 8:
            return self.chunks[indices]
        return (self.chunks[indices >> 1] >> (4 * (indices & 1))) & 15

    def goes_on_at(self, indices: np.ndarray) -> np.ndarray:
        return (self.bitmap[indices >> 6] >> (indices & 63).astype(_WORD)) & 1 == 1

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Return the number of set bits in the bitmap before each index."""
        word_indices = indices >> 6
        low_bits_mask = (np.uint64(1) << (indices & 63).astype(_WORD)) - 1
        ranks = self.directory[word_indices // _WORDS_PER_COUNT].astype(np.int64)
        ranks += np.bitwise_count(self.bitmap[word_indices] & low_bits_mask)
        for offset in range(1, _WORDS_PER_COUNT):
            in_block = word_indices % _WORDS_PER_COUNT >= offset
            ranks[in_block] += np.bitwise_count(
                self.bitmap[word_indices[in_block] - offset]
            )
        return ranks

    def unpack(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Unpack all ``count`` chunks and their continuation bits."""
        chunks = self.chunks
        if self.bits == 4:
            chunks = np.column_stack([chunks & 15, chunks >> 4]).ravel()
        bits = np.unpackbits(self.bitmap.view(np.uint8), count=count, bitorder="little")
        return chunks[:count], bits.view(bool)


@dataclass(frozen=True)
class AddressableCodes:
    """A variable-length encoding of ``count`` integers in which smaller values use fewer bits."""

    count: int
    levels: Sequence[Level]

    @classmethod
    def encode(cls, values: np.ndarray) -> "AddressableCodes":
        levels, remaining = [], values
        for bits in CHUNK_BITS:
            high_bits = remaining >> bits
            has_next = high_bits > 0
            levels.append(
                Level.of(bits, (remaining & (2**bits - 1)).astype(np.uint8), has_next)
            )
            remaining = high_bits[has_next]
        return cls(len(values), levels)

    @classmethod
    def from_sections(
        cls, count: int, sections: Sequence[np.ndarray]
    ) -> "AddressableCodes":
        """Rebuild the codes as a zero-copy view over the bytes from :meth:`sections`."""
        levels = [
            Level(bits, chunks, bitmap.view(_WORD), directory.view(_COUNT))
            for bits, (chunks, bitmap, directory) in zip(
                CHUNK_BITS, batched(sections, 3)
            )
        ]
        return cls(count, levels)

    def sections(self) -> list[np.ndarray]:
        return [
            part
            for level in self.levels
            for part in (level.chunks, level.bitmap, level.directory)
        ]

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices, in constant time per value."""
        indices = np.asarray(indices, np.int64)
        if ((indices < 0) | (indices >= self.count)).any():
            raise IndexError(f"places must lie between 0 and {self.count - 1}")
        values = np.zeros(len(indices), np.uint32)
        pending = np.arange(len(indices))
        for level, shift in self._shifted_levels():
            values[pending] |= level.chunks_at(indices).astype(np.uint32) << shift
            has_next = level.goes_on_at(indices)
            pending = pending[has_next]
            indices = level.rank(indices[has_next])
        return values

    def decode(self) -> np.ndarray:
        """Decode all values sequentially, without rank queries."""
        chunks, has_next = self.levels[0].unpack(self.count)
        values = chunks.astype(np.uint32)
        pending = np.flatnonzero(has_next)
        for level, shift in list(self._shifted_levels())[1:]:
            chunks, has_next = level.unpack(len(pending))
            values[pending] |= chunks.astype(np.uint32) << shift
            pending = pending[has_next]
        return values

    def _shifted_levels(self) -> Iterator[tuple[Level, int]]:
        return zip(self.levels, accumulate(CHUNK_BITS, initial=0))


def _pad_to_multiple(values: np.ndarray, multiple: int) -> np.ndarray:
    return np.pad(values, (0, -len(values) % multiple))
