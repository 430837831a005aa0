"""MinHash signatures, LSH bands and odd sketches of word shingles (Mitzenmacher, Pagh and Pham, 2014).

Each MinHash sample flips one bit of a bitmap. Samples shared by two texts cancel in the XOR of their bitmaps, so its
population count estimates how many differ. At high similarities, two bits per sample give almost the same precision
as the full signature.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from ledgermill.llm.arrays import (
    sizes_to_offsets,
    expand_ranges,
    extend_hashes,
    matrix_to_list_array,
    splitmix64,
    slice_by_weight,
    window_keys,
)
from ledgermill.llm.words import NON_SPACE, split_words, hash_words

SKETCH_TYPE = "struct<n_shingles: bigint, fingerprint: binary, buckets: array<bigint>, sketch: array<bigint>>"
# Shingles per chunk, sized to stay in the CPU cache while all permutations are applied.
_CACHED_SHINGLES = 2**16


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and candidate generation settings for near-duplicate detection.

    Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``percent``. With the defaults, a pair at exactly 80% shares no band with a probability of five in a million. It
    is even less likely to fail the sketch filter, which allows ``sigmas`` standard deviations. Both false negative
    rates fall steeply as similarity rises.
    """

    shingle_words: int = 5
    percent: int = 80
    samples: int = 512
    bands: int = 40
    band_samples: int = 6
    sketch_bits: int = 1024
    sigmas: float = 5

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or self.sketch_bits % 64
        ):
            raise ValueError(
                "Shingles need a word, the percentage is 1 to 100, and sketches are whole 64-bit words."
            )
        if not 0 < self.bands < 64 or self.bands * self.band_samples > self.samples:
            raise ValueError(
                "There are 1 to 63 bands, and they are cut from the samples."
            )

    def similarity(self, odd_bits: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from the Hamming distance between two sketches."""
        parity_bias = np.maximum(1 - 2 * odd_bits / self.sketch_bits, 1e-9)
        return np.maximum(
            1 + self.sketch_bits / (4 * self.samples) * np.log(parity_bias), 0
        )

    def max_odd_bits(self) -> float:
        """Return the maximum Hamming distance allowed between the sketches of a candidate pair."""
        similarity = self.percent / 100
        bits = self.sketch_bits
        expected_flips = 2 * self.samples * (1 - similarity)
        decay = math.exp(-2 * expected_flips / bits)
        sampling_variance = decay**2 * 2 * expected_flips * similarity
        collision_variance = bits / 4 * (1 - decay**2) - expected_flips * decay**2
        return bits / 2 * (1 - decay) + self.sigmas * math.sqrt(
            sampling_variance + collision_variance
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A non-empty text with fewer than ``shingle_words`` words produces a single shingle.
        """
        words = split_words(texts, NON_SPACE)
        word_hashes = hash_words(words.vocabulary)[words.ids]
        sizes = np.minimum(words.counts(), self.shingle_words)
        shingle_sets = [word_hashes[:0]] * len(texts)
        for size in np.unique(sizes[sizes > 0]).tolist():
            rows = np.flatnonzero(sizes == size)
            counts = words.counts()[rows] - size + 1
            shingles = window_keys(
                word_hashes, expand_ranges(words.bounds[rows], counts)[1], size
            )
            for row, doc_shingles in zip(
                rows, np.split(shingles, sizes_to_offsets(counts)[1:-1])
            ):
                doc_shingles.sort()
                shingle_sets[row] = doc_shingles[
                    np.append(True, doc_shingles[1:] != doc_shingles[:-1])
                ]
        return shingle_sets

    def _sample(self, shingle_sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
        """Compute each set's MinHash signature. Each permutation multiplies by an odd number modulo 2**32."""
        multipliers = (
            splitmix64(np.arange(1, self.samples + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        signatures = np.zeros((len(shingle_sets), self.samples), np.uint32)
        non_empty_rows = np.flatnonzero(sizes)
        for rows in (
            non_empty_rows[chunk]
            for chunk in slice_by_weight(sizes[non_empty_rows], _CACHED_SHINGLES)
        ):
            values, starts = (
                np.concatenate([shingle_sets[row] for row in rows]).astype(np.uint32),
                sizes_to_offsets(sizes[rows])[:-1],
            )
            signatures[rows] = np.stack(
                [
                    np.minimum.reduceat(values * multiplier, starts)
                    for multiplier in multipliers
                ],
                axis=1,
            )
        return signatures

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle count, 128-bit set fingerprint, LSH bucket per band and odd sketch."""
        shingle_sets = self.shingle_sets(texts)
        sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
        buckets, bitmaps = [], []
        for chunk in slice_by_weight(sizes + self.samples, 16 * _CACHED_SHINGLES):
            signatures = extend_hashes(
                np.arange(self.samples, dtype=np.uint64),
                self._sample(shingle_sets[chunk], sizes[chunk]),
            )
            banded = signatures[:, : self.bands * self.band_samples].reshape(
                -1, self.bands, self.band_samples
            )
            buckets.append(banded.sum(axis=2).view(np.int64))
            bit_indices = (signatures % self.sketch_bits).view(np.int64) + np.arange(
                len(signatures)
            )[:, None] * self.sketch_bits
            parity = (
                np.bincount(
                    bit_indices.ravel(), minlength=len(signatures) * self.sketch_bits
                )
                & 1
            )
            bitmaps.append(
                np.packbits(parity).view(np.int64).reshape(len(signatures), -1)
            )
        fingerprints = pa.array(
            [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets],
            pa.binary(),
        )
        columns = [
            sizes,
            fingerprints,
            matrix_to_list_array(np.concatenate(buckets)),
            matrix_to_list_array(np.concatenate(bitmaps)),
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_shingles", "fingerprint", "buckets", "sketch"]
        )
