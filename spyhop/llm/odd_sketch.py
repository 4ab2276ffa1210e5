"""MinHash signatures of word shingles: LSH bands to find candidates, odd sketches to score them.

An odd sketch flips one bit per sample (Mitzenmacher, Pagh and Pham, 2014). Samples shared by two
documents cancel in the XOR of their sketches, so its popcount measures only the symmetric
difference. This makes it precise at high similarity, using an eighth of the samples' space.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import exp, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from spyhop.llm.batches import (
    ASCII_WHITESPACE,
    hash_windows,
    hash_words,
    find_run_starts,
    mix64,
    iter_slices,
)

SIGNATURE_SCHEMA = "n_shingles long, digest binary, bands array<long>, sketch binary"

_SIGNATURE_ARROW_TYPE = pa.struct(
    {
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "bands": pa.list_(pa.int64()),
        "sketch": pa.binary(),
    }
)
_SHINGLE_CHUNK_SIZE = 256


@dataclass(frozen=True)
class Similarity:
    """Jaccard threshold and sketch parameters for near-duplicate detection.

    With the defaults, the LSH false negative rate is two in a million for pairs at exactly 75%
    similarity, and five in a billion at 80%. The sketch filter rejects a pair only if its estimate
    is ``tolerance`` standard deviations below the threshold, so it misses even fewer.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 48
    band_rows: int = 5
    sketch_words: int = 16
    tolerance: float = 5.5

    @property
    def samples(self) -> int:
        """The number of MinHash samples per document."""
        return self.bands * self.band_rows

    @property
    def sketch_bits(self) -> int:
        """The sketch size in bits."""
        return 64 * self.sketch_words

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's sorted, distinct 64-bit shingle hashes. A short text is one shingle."""
        for batch_slice in iter_slices(texts):
            word_hashes, offsets = hash_words(
                pc.ascii_lower(texts[batch_slice]), ASCII_WHITESPACE
            )
            window_hashes = hash_windows(word_hashes, self.shingle_words)
            for start, stop in pairwise(offsets.tolist()):
                if stop - start < self.shingle_words:
                    yield hash_windows(word_hashes[start:stop], max(stop - start, 1))
                else:
                    sorted_hashes = np.sort(
                        window_hashes[start : stop - self.shingle_words + 1]
                    )
                    yield sorted_hashes[find_run_starts(sorted_hashes)]

    def sign(self, texts: pa.Array) -> pa.Array:
        """Compute each text's signature, following :data:`SIGNATURE_SCHEMA`.

        Equal shingle sets have equal digests. An empty set has a null digest.
        """
        salts = mix64(np.arange(1, self.samples + 1, dtype=np.uint64))
        multipliers = (salts | 1).astype(np.uint32)
        shingle_sets = list(self.shingle_sets(texts))
        minhashes = np.full(
            (len(shingle_sets), self.samples), np.iinfo(np.uint32).max, np.uint32
        )
        signatures = []
        for shingles, minhash in zip(shingle_sets, minhashes):
            values = shingles.astype(np.uint32)[:, None]
            for start in range(0, len(values), _SHINGLE_CHUNK_SIZE):
                permuted = values[start : start + _SHINGLE_CHUNK_SIZE] * multipliers
                np.minimum(minhash, permuted.min(axis=0), out=minhash)
            samples = mix64(salts ^ minhash)
            bands = samples.reshape(self.bands, -1).sum(axis=1).view(np.int64)
            flips = np.bincount(
                (samples % self.sketch_bits).view(np.int64), None, self.sketch_bits
            )
            signature = (
                xxhash.xxh3_128_digest(shingles),
                bands,
                np.packbits(flips & 1).tobytes(),
            )
            signatures.append(
                (len(shingles), *(signature if len(shingles) else [None] * 3))
            )
        return pa.array(signatures, _SIGNATURE_ARROW_TYPE)

    def estimate(self, sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of ``sketch`` to each of ``others`` from their XOR."""
        hamming_distance = np.bitwise_count(others ^ sketch).sum(axis=-1)
        parity_bias = np.maximum(
            1 - 2 * hamming_distance / self.sketch_bits, 1 / self.sketch_bits
        )
        return 1 + self.sketch_bits / (4 * self.samples) * np.log(parity_bias)

    def least_estimate(self) -> float:
        """Return the lower confidence bound on the estimate for a pair at the threshold."""
        distance = 1 - self.percent / 100
        bits = self.sketch_bits
        load_factor = 2 * self.samples * distance / bits
        sampling_variance = distance * (1 - distance) / self.samples
        collision_variance = (
            bits
            * (exp(4 * load_factor) - 1 - 4 * load_factor)
            / (4 * self.samples) ** 2
        )
        return (
            1 - distance - self.tolerance * sqrt(sampling_variance + collision_variance)
        )
