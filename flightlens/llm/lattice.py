"""Locality-sensitive hashing with the E8 lattice.

A unit vector is randomly projected into eight-dimensional blocks, and each block is quantized to
the nearest point of E8, the best known lattice quantizer in that dimension. Similar vectors hash to
the same or adjacent Voronoi cells, so a search also probes the cells across the nearest facets.
See Jegou, Amsaleg, Schmid and Gros, "Query-adaptive locality sensitive hashing", 2008.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np


def _shortest_vectors() -> np.ndarray:
    integer_vectors = [v for v in product((-1, 0, 1), repeat=8) if v.count(0) == 6]
    half_integer_vectors = [
        v for v in product((-0.5, 0.5), repeat=8) if sum(v) % 2 == 0
    ]
    return np.array(integer_vectors + half_integer_vectors)


# Offsets from a lattice point to its 240 nearest neighbours, one per facet of its Voronoi cell.
NEIGHBOURS = _shortest_vectors()


def _nearest_even_sum(points: np.ndarray) -> np.ndarray:
    """Round to integers; if a row's sum is odd, round its largest-error coordinate the other way."""
    rounded = np.rint(points)
    error = points - rounded
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    max_error_dims = np.abs(error[odd_rows]).argmax(axis=1)
    rounded[odd_rows, max_error_dims] += np.where(
        error[odd_rows, max_error_dims] < 0, -1, 1
    )
    return rounded


def nearest_point(points: np.ndarray) -> np.ndarray:
    """Return each row's nearest E8 point: all integers or all half-integers, with an even sum."""
    integer_points = _nearest_even_sum(points)
    half_integer_points = _nearest_even_sum(points - 0.5) + 0.5
    is_integer_nearer = np.square(points - integer_points).sum(axis=1) <= np.square(
        points - half_integer_points
    ).sum(axis=1)
    return np.where(is_integer_nearer[:, None], integer_points, half_integer_points)


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH with independent ``tables`` whose cells are products of ``blocks`` E8 cells.

    ``probes`` includes a vector's home cell. ``spread`` is the distance, in lattice units per
    projected coordinate, between two vectors at the cosine threshold. More blocks or a larger
    spread reduce random collisions; more tables or probes improve recall.
    """

    tables: int = 8
    blocks: int = 2
    probes: int = 6
    spread: float = 0.13
    seed: int = 0

    def cells(self, vectors: np.ndarray, threshold: float) -> np.ndarray:
        """Return 64-bit cell IDs indexed by vector, table and probe. Probe 0 is the home cell."""
        rng = np.random.default_rng(self.seed)
        shape = (self.tables, self.blocks, 8)
        # A cell ID is a random linear hash of the doubled coordinates, so a neighbour's ID can be
        # computed by adding a fixed offset.
        hash_coeffs = rng.integers(-(2**63), 2**63, shape)
        neighbour_offsets = (hash_coeffs @ (2 * NEIGHBOURS.T).astype(np.int64)).reshape(
            1, self.tables, -1
        )
        shift = rng.uniform(0, 1024, shape)
        projection = rng.standard_normal((vectors.shape[1], shift.size))

        scale = self.spread / np.sqrt(max(2 - 2 * threshold, 1e-9))
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        points = (unit_vectors @ projection * scale + shift.ravel()).reshape(-1, 8)
        centres = nearest_point(points)
        home_cells = (
            (2 * centres).astype(np.int64).reshape(-1, *shape) * hash_coeffs
        ).sum(axis=(2, 3))

        facet_scores = ((points - centres) @ NEIGHBOURS.T).reshape(
            len(vectors), self.tables, -1
        )
        probed_cells = [home_cells[:, :, None]]
        for _ in range(1, self.probes):
            nearest_facet = facet_scores.argmax(axis=2, keepdims=True)
            np.put_along_axis(facet_scores, nearest_facet, -np.inf, axis=2)
            probed_cells.append(
                probed_cells[0]
                + np.take_along_axis(neighbour_offsets, nearest_facet, axis=2)
            )
        return np.concatenate(probed_cells, axis=2)
