"""Inverted file index with product quantisation, or IVF-PQ (Jégou, Douze and Schmid, 2011).

Each vector is assigned to the inverted list of its nearest centre. Its residual from that centre is split into
subspaces, and each subvector is encoded as one byte: the index of the nearest codeword.
"""

from dataclasses import dataclass

import numpy as np

NUM_CODEWORDS = 256

_SAMPLES_PER_CODEWORD = 32
_LLOYD_ITERATIONS = 6
_BATCH_ROWS = 1024


@dataclass(frozen=True)
class Quantiser:
    """A trained IVF-PQ quantiser: `centres[list]` is a list's centre and `codebooks[subspace, code]` a codeword."""

    centres: np.ndarray
    codebooks: np.ndarray

    def nearest_lists(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the IDs of the `num_probes` nearest lists for each vector, starting with its assigned list."""
        return np.argsort(
            _squared_distances(self._fitted(vectors), self.centres),
            axis=1,
            kind="stable",
        )[:, :num_probes]

    def encode(
        self, vectors: np.ndarray, lists: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's PQ code within its list, and its reconstruction error as a Euclidean distance."""
        residuals = self._residuals(vectors, lists)
        codes = [
            _nearest_centre_indices(residual, codebook)
            for residual, codebook in zip(residuals, self.codebooks)
        ]
        squared_errors = sum(
            ((residual - codebook[code]) ** 2).sum(axis=1)
            for residual, codebook, code in zip(residuals, self.codebooks, codes)
        )
        return np.stack(codes, axis=1).astype(np.uint8), np.sqrt(squared_errors)

    def distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Return squared distances from unquantised queries to a list's encoded vectors, with one row per query.

        Uses asymmetric distance computation (ADC), with one lookup table per subspace.
        """
        total = np.zeros((len(codes), len(queries)), np.float32)
        for residual, codebook, code in zip(
            self._residuals(queries, list_id), self.codebooks, codes.T
        ):
            total += _squared_distances(codebook, residual)[code]
        return total.T

    def _residuals(
        self, vectors: np.ndarray, lists: np.ndarray | int
    ) -> list[np.ndarray]:
        return np.split(
            self._fitted(vectors) - self.centres[lists], len(self.codebooks), axis=1
        )

    def _fitted(self, vectors: np.ndarray) -> np.ndarray:
        return _pad_or_truncate(vectors, self.centres.shape[1])


def fit_quantiser(sample: np.ndarray, lists: int, subspaces: int) -> Quantiser:
    """Fit the list centres and codebooks with k-means. `sample` must be in random order."""
    sample = _pad_or_truncate(sample, -(-sample.shape[1] // subspaces) * subspaces)
    centres = _k_means(sample, lists)
    codebook_sample = sample[-NUM_CODEWORDS * _SAMPLES_PER_CODEWORD :]
    residuals = np.split(
        codebook_sample - centres[_nearest_centre_indices(codebook_sample, centres)],
        subspaces,
        axis=1,
    )
    return Quantiser(
        centres, np.stack([_k_means(residual, NUM_CODEWORDS) for residual in residuals])
    )


def _pad_or_truncate(vectors: np.ndarray, dim: int) -> np.ndarray:
    """Zero-pad or truncate vectors to `dim` dimensions. Neither operation increases a distance."""
    resized = np.zeros((len(vectors), dim), np.float32)
    resized[:, : vectors.shape[1]] = vectors[:, :dim]
    return resized


def _k_means(points: np.ndarray, num_clusters: int) -> np.ndarray:
    centres = points[:num_clusters].copy()
    for _ in range(_LLOYD_ITERATIONS):
        assignments = _nearest_centre_indices(points, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, assignments, points)
        sizes = np.bincount(assignments, minlength=len(centres))
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


def _nearest_centre_indices(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    batches = np.array_split(points, -(-len(points) // _BATCH_ROWS))
    return np.concatenate(
        [_squared_distances(batch, centres).argmin(axis=1) for batch in batches]
    )


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    distances = -2 * left @ right.T
    distances += np.einsum("ij,ij->i", left, left)[:, None]
    distances += np.einsum("ij,ij->i", right, right)
    return distances
