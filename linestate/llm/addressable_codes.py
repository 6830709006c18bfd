"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Level 0 stores the low-order bits of every value. A continuation bitmap flags the values that have
more bits, and the next level stores the next bits of those values only. The rank of a set bit,
computed from a directory of cumulative counts, is the value's index in the next level. This allows
random access in one step per level, without decoding adjacent values.

The encoding is a sequence of little-endian 64-bit words: the number of levels; the chunk width and
chunk count of each level; and then each level's chunks, followed by its bitmap and rank directory
on every level except the last.
"""

from typing import NamedTuple

import numpy as np

_WORD_DTYPE = np.dtype("<u8")
_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
_BITS_PER_FLAG = 1 + 64 / _BLOCK_BITS


def find_optimal_widths(values: np.ndarray) -> list[int]:
    """Return the chunk widths that minimize encoded size, including bitmaps and directories."""
    bits = max(1, int(values.max(initial=0)).bit_length())
    best = {bits: (0.0, [])}
    for low in reversed(range(bits)):
        n_chunks = np.count_nonzero(values >= 1 << low) if low else len(values)
        best[low] = min(
            (
                n_chunks * (high - low + _BITS_PER_FLAG * (high < bits)) + size,
                [high - low, *widths],
            )
            for high, (size, widths) in best.items()
        )
    return best[0][1]


def _packed_word_count(count: int, width: int) -> int:
    """Return the number of words needed to pack ``count`` chunks in groups of eight.

    Includes padding so that an 8-byte read starting at any chunk stays in bounds.
    """
    return -(-count // 8) * width // 8 + 2


def _pack_chunks(chunks: np.ndarray, width: int) -> bytes:
    groups = np.zeros((len(chunks) // 8 + 1, width + 8), np.uint8)
    for lane in range(8):
        byte, bit = divmod(lane * width, 8)
        lane_chunks = chunks[lane::8].astype(_WORD_DTYPE)
        np.ndarray(len(lane_chunks), _WORD_DTYPE, groups, byte, width + 8)[:] |= (
            lane_chunks << bit
        )
    packed = groups[: -(-len(chunks) // 8), :width].tobytes()
    return packed.ljust(8 * _packed_word_count(len(chunks), width), b"\0")


def _build_rank_bitmap(flags: np.ndarray) -> bytes:
    padded = np.pad(flags, (0, -len(flags) % _BLOCK_BITS))
    bitmap = np.packbits(padded, bitorder="little").view(_WORD_DTYPE)
    block_counts = np.bitwise_count(bitmap).reshape(-1, _BLOCK_WORDS).sum(axis=1)
    return (
        bitmap.tobytes()
        + (np.cumsum(block_counts) - block_counts).astype(_WORD_DTYPE).tobytes()
    )


def encode(values: np.ndarray) -> bytes:
    """Encode unsigned 32-bit values as directly addressable codes."""
    widths = find_optimal_widths(values)
    header, sections = [len(widths)], []
    for level, width in enumerate(widths, start=1):
        header += [width, len(values)]
        sections.append(_pack_chunks(values & (2**width - 1), width))
        if level < len(widths):
            has_more_bits = values >= 1 << width
            sections.append(_build_rank_bitmap(has_more_bits))
            values = np.compress(has_more_bits, values) >> width
    return b"".join([np.array(header, _WORD_DTYPE).tobytes(), *sections])


class _Level(NamedTuple):
    width: int
    size: int
    chunks: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray

    def chunks_at(self, indices: np.ndarray) -> np.ndarray:
        unaligned_words = np.ndarray(
            self.chunks.nbytes - 7, _WORD_DTYPE, self.chunks, strides=1
        )
        bit_offsets = indices * self.width
        return (unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7)) & (
            2**self.width - 1
        )

    def all_chunks(self) -> np.ndarray:
        groups = np.empty((-(-self.size // 8), 8), np.uint32)
        for lane in range(8 if self.size else 0):
            byte, bit = divmod(lane * self.width, 8)
            groups[:, lane] = (
                np.ndarray(len(groups), _WORD_DTYPE, self.chunks, byte, self.width)
                >> bit
            )
        return groups.ravel()[: self.size] & (2**self.width - 1)

    def continues(self, indices: np.ndarray) -> np.ndarray:
        return (self.bitmap[indices >> 6] >> (indices & 63)) & 1 == 1

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each index."""
        block, word = indices // _BLOCK_BITS, indices >> 6
        counts = np.bitwise_count(self.bitmap.reshape(-1, _BLOCK_WORDS)[block])
        is_preceding = np.arange(_BLOCK_WORDS) < (word % _BLOCK_WORDS)[:, None]
        rank_in_word = np.bitwise_count(
            self.bitmap[word] & ((np.uint64(1) << (indices & 63)) - 1)
        )
        return (
            self.directory[block]
            + counts.sum(axis=1, where=is_preceding)
            + rank_in_word
        )


class AddressableCodes:
    """A zero-copy view of encoded values that decodes them on demand."""

    def __init__(self, encoded: bytes | np.ndarray):
        words = np.frombuffer(encoded, _WORD_DTYPE)
        n_levels = int(words[0])
        header, words = np.split(words[1:], [2 * n_levels])
        self._levels = []
        for level, (width, size) in enumerate(header.reshape(-1, 2).tolist(), start=1):
            n_blocks = -(-size // _BLOCK_BITS) if level < n_levels else 0
            ends = np.cumsum(
                [_packed_word_count(size, width), n_blocks * _BLOCK_WORDS, n_blocks]
            )
            if ends[-1] > len(words):
                raise ValueError("the encoded values are cut off")
            *sections, words = np.split(words, ends)
            self._levels.append(_Level(width, size, *sections))

    def __len__(self) -> int:
        return self._levels[0].size

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Decode the values at the given positions."""
        indices = np.asarray(positions).astype(np.uint64)
        if (indices >= len(self)).any():
            raise IndexError(f"there are only {len(self)} values")
        values = np.zeros(len(indices), np.uint64)
        pending, shift = np.arange(len(indices)), 0
        for level in self._levels:
            values[pending] |= level.chunks_at(indices) << shift
            if level is not self._levels[-1]:
                has_more_bits = level.continues(indices)
                pending = pending[has_more_bits]
                indices = level.rank(indices[has_more_bits])
                shift += level.width
        return values.astype(np.uint32)

    def all(self) -> np.ndarray:
        """Decode all values in order, without rank queries."""
        values = self._levels[-1].all_chunks()
        for level in reversed(self._levels[:-1]):
            flags = np.unpackbits(level.bitmap.view(np.uint8), bitorder="little").view(
                bool
            )
            high_bits, values = values, level.all_chunks()
            values[np.flatnonzero(flags)] |= high_bits << level.width
        return values
