"""Binary fuse filters (Graf and Lemire, 2022): static sets of 64-bit keys at about 9 bits per key.

Each key hashes to three cells in consecutive segments of a byte array. The array is solved so that
the three cells of every member XOR to its fingerprint. There are no false negatives, and the false
positive rate is 1/256.
"""

import math
from dataclasses import dataclass
from itertools import count

import numpy as np

from forecourt.llm.arrays import mix64

CELLS_PER_KEY = 3
MAX_SEGMENT_BITS = 18


@dataclass(frozen=True)
class FuseFilter:
    seed: int
    segment_length: int
    cells: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "FuseFilter":
        """Build a filter from `keys`, which may be empty or contain duplicates."""
        keys = np.unique(keys)
        # Empirical sizing formulas from the paper for three cells per key.
        log_size = math.log(max(len(keys), 2))
        segment_length = 1 << min(
            int(log_size / math.log(3.33) + 2.25), MAX_SEGMENT_BITS
        )
        capacity = len(keys) * max(1.125, 0.875 + 0.25 * math.log(1e6) / log_size)
        num_segments = max(math.ceil(capacity / segment_length), CELLS_PER_KEY)
        for seed in count():
            # Construction can fail for a given seed. Each retry also adds one segment.
            candidate = cls(
                seed,
                segment_length,
                np.zeros((num_segments + seed) * segment_length, "u1"),
            )
            if candidate._solve(keys):
                return candidate

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership. False means the key is definitely absent."""
        cell_indices, fingerprints = self._locate(keys)
        return np.bitwise_xor.reduce(self.cells[cell_indices]) == fingerprints

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = mix64(mix64(keys.view(np.uint64)) + np.uint64(self.seed))
        first_segment = hashes % (
            len(self.cells) // self.segment_length - CELLS_PER_KEY + 1
        )
        bits = mix64(hashes)
        cell_indices = [
            (first_segment + n) * self.segment_length
            + (bits >> n * MAX_SEGMENT_BITS) % self.segment_length
            for n in range(CELLS_PER_KEY)
        ]
        return np.array(cell_indices, np.int64), (bits >> 56).astype(np.uint8)

    def _solve(self, keys: np.ndarray) -> bool:
        """Peel keys from singleton cells, then fill those cells in reverse. Return True on success."""
        cell_indices, fingerprints = self._locate(keys)
        key_counts = np.bincount(cell_indices.ravel(), minlength=len(self.cells))
        # Once a cell has one key left, the sum of its key indices is that key's index.
        key_index_sums = np.zeros(len(self.cells), np.int64)
        np.add.at(
            key_index_sums,
            cell_indices.ravel(),
            np.tile(np.arange(len(keys)), CELLS_PER_KEY),
        )

        layers = []
        singletons = np.flatnonzero(key_counts == 1)
        while len(singletons):
            peeled, first_indices = np.unique(
                key_index_sums[singletons], return_index=True
            )
            layers.append((peeled, singletons[first_indices]))
            affected_cells = cell_indices[:, peeled].ravel()
            np.subtract.at(key_counts, affected_cells, 1)
            np.subtract.at(
                key_index_sums, affected_cells, np.tile(peeled, CELLS_PER_KEY)
            )
            singletons = affected_cells[key_counts[affected_cells] == 1]
        if key_counts.any():
            return False
        for peeled, assigned_cells in reversed(layers):
            other_cells_xor = np.bitwise_xor.reduce(self.cells[cell_indices[:, peeled]])
            self.cells[assigned_cells] = fingerprints[peeled] ^ other_cells_xor
        return True
