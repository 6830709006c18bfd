"""Shingle sets and their b-bit MinHash signatures (Li and König, 2010)."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linestate.llm import arrays
from linestate.llm.texts import SPLIT_ON_WHITESPACE, find_words

_SHINGLE_BATCH_SIZE = 1 << 16


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``shingle_words`` words as sorted 64-bit hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with too few words
    produces a single shingle of all its words, and a text with no words produces an empty set.
    """
    data, offsets = arrays.flatten_bytes(pc.ascii_lower(texts))
    words = find_words(data, offsets, SPLIT_ON_WHITESPACE)
    word_counts = np.diff(words.offsets)
    pad_width = shingle_words - 1
    hashes = arrays.hash_spans(data, words.starts, words.lengths)
    padded = np.insert(hashes, np.repeat(words.offsets[1:], pad_width), 0)
    shingles = np.zeros(max(len(padded) - pad_width, 0), np.uint64)
    for shift in range(shingle_words):
        shingles *= arrays.GOLDEN_RATIO_64
        shingles += padded[shift : shift + len(shingles)]
    shingles = arrays.mix64(shingles)

    starts = words.offsets[:-1] + pad_width * np.arange(len(word_counts))
    ends = starts + np.maximum(word_counts - pad_width, word_counts > 0)
    sorted_shingles = [
        np.sort(shingles[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return [members[arrays.changes(members)] for members in sorted_shingles]


@dataclass(frozen=True)
class MinHash:
    """MinHash with ``bands * rows`` hashes per set; signatures keep the low ``bits`` bits of each.

    With the defaults, two sets with Jaccard similarity 0.8 share no band with probability 1.3e-7,
    and a signature takes 104 bytes. Lower thresholds need fewer rows per band.
    """

    bands: int = 40
    rows: int = 5
    bits: int = 4

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8, 16):
            raise ValueError("bits must be 1, 2, 4, 8 or 16")

    @property
    def size(self) -> int:
        return self.bands * self.rows

    def minima(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return each set's min-hash under every 32-bit permutation, or zeros for an empty set."""
        padded_sets = [
            members if len(members) else np.zeros(1, np.uint64) for members in sets
        ]
        offsets = arrays.lengths_to_offsets([len(members) for members in padded_sets])
        values = (np.concatenate(padded_sets) >> 32).astype(np.uint32)
        multipliers = (
            arrays.mix64(np.arange(1, self.size + 1, dtype=np.uint64)).astype(np.uint32)
            | 1
        )
        minima = np.empty((self.size, len(sets)), np.uint32)
        batch_offsets = arrays.run_offsets(offsets[:-1] // _SHINGLE_BATCH_SIZE)
        for low, high in zip(batch_offsets, batch_offsets[1:]):
            batch = values[offsets[low] : offsets[high]]
            starts = offsets[low:high] - offsets[low]
            permuted = np.empty_like(batch)
            for row, multiplier in zip(minima, multipliers):
                np.multiply(batch, multiplier, out=permuted)
                np.minimum.reduceat(permuted, starts, out=row[low:high])
        # A product's low bits depend only on the low bits of its factors, so mix before truncating.
        return arrays.mix64(minima.T.astype(np.uint64, order="C"))

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        """Hash each band's full minima into an LSH bucket key, seeded to differ between bands."""
        keys = np.arange(self.bands, dtype=np.uint64)
        for row in range(self.rows):
            keys = arrays.mix64(keys + minima[:, row :: self.rows])
        return keys.view(np.int64)

    def signatures(self, minima: np.ndarray) -> np.ndarray:
        """Pack the low bits of the minima into 64-bit words."""
        hashes_per_word = 64 // self.bits
        low_bits = np.pad(
            minima & (2**self.bits - 1), [(0, 0), (0, -self.size % hashes_per_word)]
        )
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        return (low_bits.reshape(len(low_bits), -1, hashes_per_word) << shifts).sum(
            axis=2
        )

    def estimate(self, signature: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity to each of ``others`` as the chance-corrected match rate."""
        diff_bits = signature ^ others
        for step in range(self.bits.bit_length() - 1):
            diff_bits |= diff_bits >> (1 << step)
        low_bit_mask = np.uint64((2**64 - 1) // (2**self.bits - 1))
        match_rate = (
            1 - np.bitwise_count(diff_bits & low_bit_mask).sum(axis=-1) / self.size
        )
        return self._without_chance(match_rate)

    def _without_chance(self, match_rate: np.ndarray | float) -> np.ndarray | float:
        collision_prob = 2.0**-self.bits
        return (match_rate - collision_prob) / (1 - collision_prob)

    def least_estimate(
        self, similarity: float, false_negative_rate: float = 1e-7
    ) -> float:
        """Return the cutoff to apply to estimates for a given true ``similarity``.

        Sets with that similarity fall below it with probability at most ``false_negative_rate``.
        """
        p = similarity + (1 - similarity) * 2.0**-self.bits
        cdf = 0.0
        for matches in range(self.size + 1):
            cdf += (
                math.comb(self.size, matches)
                * p**matches
                * (1 - p) ** (self.size - matches)
            )
            if cdf > false_negative_rate:
                break
        return self._without_chance((matches - 0.5) / self.size)
