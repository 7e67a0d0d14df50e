"""k-means on standardized points, with multiple runs batched into each pass over the data.

MLlib's ``KMeans`` performs one run per fit and does not accept initial centres. Ten initializations
for each k from 2 to 10 would take ninety fits; here they need only as many passes as the slowest run.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numeric import deterministic_uniform
from riskloom.learning.passes import BlockSums
from riskloom.operators.cleaning import standardize
from riskloom.operators.columns import Series
from riskloom.schema import DEFAULT_SEED

MAX_ITERATIONS = 300

# In each seeding round, every run samples _OVERSAMPLING candidates per centre from all points.
_OVERSAMPLING = 4
_SEEDING_ROUNDS = 2
_TRIALS_PER_CENTRE = 4


@dataclass(frozen=True)
class Points:
    """A DataFrame with a key column and standardized coordinate columns."""

    rows: DataFrame
    key: str
    coordinates: tuple[str, ...]

    @classmethod
    def standardized(cls, rows: DataFrame, key: str, measures: Series) -> Self:
        """Add each measure as a z-score coordinate, using 0 where it is undefined.

        The input is scanned several times, so pass a materialized or checkpointed DataFrame.
        """
        return cls(standardize(rows, measures), key, tuple(measures))

    @cached_property
    def count(self) -> int:
        """The number of points."""
        return self.rows.count()


@dataclass(frozen=True)
class Clustering:
    """Cluster centres and inertia (the within-cluster sum of squared distances to the mean)."""

    centres: np.ndarray
    inertia: float

    def assign(self, coordinates: Sequence[str]) -> Column:
        """Return the index of the nearest centre, breaking ties by lowest index."""
        distances = F.array(
            *(_squared_distance(coordinates, c) for c in self.centres.tolist())
        )
        return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def best_clusterings(
    points: Points,
    ks: Iterable[int],
    starts: int = 10,
    seed: int = DEFAULT_SEED,
    tolerance: float = 1e-6,
) -> dict[int, Clustering]:
    """Return the lowest-inertia run for each k, with clusters numbered in sorted centre order."""
    if not points.count:
        return dict.fromkeys(
            ks, Clustering(np.zeros((1, len(points.coordinates))), 0.0)
        )
    run_ks = [k for k in ks for _ in range(starts)]
    seeded_df = points.rows.select(
        *points.coordinates, deterministic_uniform(points.key, seed)
    )
    with BlockSums(seeded_df) as blocks:
        centre_sets = _init_centres(blocks, run_ks, len(points.coordinates), seed)
        results = _run_lloyd(blocks, centre_sets, MAX_ITERATIONS, tolerance)
    best = {}
    for k, run in zip(run_ks, results):
        if k not in best or run.inertia < best[k].inertia:
            best[k] = Clustering(_sorted_rows(run.centres), run.inertia)
    return best


def run_lloyd(
    points: Points,
    starts: Sequence[np.ndarray],
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = 0.0,
) -> list[Clustering]:
    """Run Lloyd's algorithm from each set of initial centres; empty clusters keep their centre.

    A run converges when updating its centres reduces inertia by at most ``tolerance`` times its
    inertia. Each result holds the centres used in the last assignment step.
    """
    with BlockSums(points.rows.select(*points.coordinates)) as blocks:
        return _run_lloyd(blocks, starts, max_iterations, tolerance)


def _run_lloyd(
    blocks: BlockSums,
    starts: Sequence[np.ndarray],
    max_iterations: int,
    tolerance: float,
) -> list[Clustering]:
    active, results = dict(enumerate(starts)), {}
    for _ in range(max_iterations):
        runs = list(active)
        centre_sets = list(active.values())
        for run, centres, sums in zip(
            runs, centre_sets, _cluster_sums(blocks, centre_sets)
        ):
            active[run], inertia, improvement = _move_centres(centres, sums)
            results[run] = Clustering(centres, inertia)
            if improvement <= tolerance * inertia:
                del active[run]
        if not active:
            break
    return [results[run] for run in range(len(starts))]


def _squared_distance(coordinates: Sequence[str], centre: Sequence[float]) -> Column:
    diffs = (
        f"(`{name}` - {position!r}D)" for name, position in zip(coordinates, centre)
    )
    return F.expr(" + ".join(f"{diff} * {diff}" for diff in diffs))


def _cluster_sums(
    blocks: BlockSums, centre_sets: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Compute each cluster's point count, sum of squared norms and coordinate sums in one pass."""
    dimensions = centre_sets[0].shape[1]
    offsets = np.cumsum(list(map(len, centre_sets)))

    def sum_by_cluster(block):
        block = block[:, :dimensions]
        terms = np.vstack([np.ones(len(block)), (block**2).sum(axis=1), block.T])
        sums = []
        for centres in centre_sets:
            nearest = (block @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)
            sums.append([np.bincount(nearest, term, len(centres)) for term in terms])
        return np.hstack(sums).T

    return np.split(
        blocks(sum_by_cluster, int(offsets[-1]), dimensions + 2), offsets[:-1]
    )


def _move_centres(
    centres: np.ndarray, sums: np.ndarray
) -> tuple[np.ndarray, float, float]:
    """Return the cluster means, the inertia around them and the reduction in inertia."""
    sizes = sums[:, :1]
    squared_norms = sums[:, 1]
    totals = sums[:, 2:]
    means = np.divide(totals, sizes, out=centres.copy(), where=sizes > 0)
    inertia = max(0.0, float(squared_norms.sum() - (means * totals).sum()))
    return means, inertia, float((sizes * (means - centres) ** 2).sum())


def _sorted_rows(centres: np.ndarray) -> np.ndarray:
    return centres[np.lexsort(centres.T[::-1])]


def _init_centres(
    blocks: BlockSums, ks: Sequence[int], dimensions: int, seed: int
) -> list[np.ndarray]:
    """Initialize centres with k-means|| (Bahmani et al.), one run per entry of ``ks``.

    Each run samples candidates from all points, weights each by the number of points nearest to it,
    and selects its centres among them. Fewer than k distinct points yield fewer than k centres.
    """
    rng = np.random.default_rng(seed)
    candidates = [np.empty((0, dimensions))] * len(ks)
    for counts in [[1] * len(ks), *[[_OVERSAMPLING * k for k in ks]] * _SEEDING_ROUNDS]:
        sampled = _sample_candidates(blocks, candidates, counts, rng)
        candidates = [
            np.unique(np.vstack(pair), axis=0) for pair in zip(candidates, sampled)
        ]
    weights = (sums[:, 0] for sums in _cluster_sums(blocks, candidates))
    return [_pick_centres(*run, rng) for run in zip(candidates, weights, ks)]


def _sample_candidates(
    blocks: BlockSums,
    centre_sets: Sequence[np.ndarray],
    counts: Sequence[int],
    rng: np.random.Generator,
) -> list[np.ndarray]:
    """Sample points for each run in one pass, weighted by squared distance to its nearest candidate.

    Each sample is the point with the smallest exponentially distributed key in a random bucket.
    Keys derive from each point's own random value (the last column), so the result is independent
    of partitioning.
    """
    multipliers = rng.integers(2**64, size=len(counts), dtype=np.uint64) | 1
    width = 1 + centre_sets[0].shape[1]

    def sample_block(block):
        points = block[:, :-1]
        row_seeds = (block[:, -1] * 2**53).astype(np.uint64)
        norms, results = (points**2).sum(axis=1), []
        for centres, count, multiplier in zip(centre_sets, counts, multipliers):
            partial_costs = (
                (centres**2).sum(axis=1)[:, None] - 2 * centres @ points.T
            ).min(0, initial=np.inf)
            costs = partial_costs + norms if len(centres) else np.ones(len(points))
            eligible = np.flatnonzero(costs > 1e-12 * norms)
            hashes = (row_seeds[eligible] * multiplier >> np.uint64(11)).astype(
                np.int64
            )
            keys = -np.log((hashes + 1) / 2**53) / costs[eligible]
            buckets = hashes % count
            samples = np.full((count, width), np.inf)
            np.minimum.at(samples[:, 0], buckets, keys)
            is_selected = keys == samples[buckets, 0]
            samples[buckets[is_selected], 1:] = points[eligible[is_selected]]
            results.append(samples)
        return np.vstack(results)

    by_run = np.split(
        blocks.least(sample_block, sum(counts), width), np.cumsum(counts)[:-1]
    )
    return [samples[np.isfinite(samples[:, 0]), 1:] for samples in by_run]


def _pick_centres(
    candidates: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Select centres from weighted candidates with greedy k-means++ (Arthur and Vassilvitskii)."""
    selected = []
    costs = np.full(len(candidates), np.inf)
    while len(selected) < k and costs.any():
        sampling_weights, num_trials = (
            (costs, _TRIALS_PER_CENTRE) if selected else (weights, 1)
        )
        trials = rng.choice(
            candidates, num_trials, p=sampling_weights / sampling_weights.sum()
        )
        trial_costs = np.minimum(
            costs, weights * ((candidates - trials[:, None]) ** 2).sum(axis=2)
        )
        best_trial = trial_costs.sum(axis=1).argmin()
        selected.append(trials[best_trial])
        costs = trial_costs[best_trial]
    return np.array(selected)
