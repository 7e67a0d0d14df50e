"""Improved consistent weighted sampling (Ioffe, 2010) and weighted Jaccard similarity."""

import numpy as np

from riskloom.llm.blocks import splitmix64

_FEATURE_BATCH_SIZE = 256


def consistent_samples(
    features: np.ndarray, weights: np.ndarray, n_samples: int, seed: int
) -> np.ndarray:
    """Return a hash of each sampled (feature, level) pair, for 64-bit features with weights > 0.

    The probability that two weighted sets match on a sample equals their weighted Jaccard
    similarity. Random values are derived from feature hashes, so they are identical across tasks.
    """
    multipliers = np.random.default_rng(seed).integers(
        2**64, size=(5, n_samples, 1), dtype=np.uint64
    )
    min_costs = np.full(n_samples, np.inf)
    signature = np.zeros(n_samples, np.uint64)
    sample_indices = np.arange(n_samples)
    for start in range(0, len(features), _FEATURE_BATCH_SIZE):
        batch = slice(start, start + _FEATURE_BATCH_SIZE)
        keys = splitmix64(features[batch])
        u1, u2, u3, u4, offset = (
            _hash_to_uniform(keys * (factor | 1)) for factor in multipliers
        )
        step, scale = -np.log(u1 * u2), -np.log(u3 * u4)
        levels = np.floor(np.log(weights[batch]).astype(np.float32) / step + offset)
        costs = np.log(scale) - step * (levels - offset + 1)
        min_indices = costs.argmin(axis=1)
        level = levels[sample_indices, min_indices].astype(np.int64).view(np.uint64)
        is_lower = costs[sample_indices, min_indices] < min_costs
        min_costs[is_lower] = costs[sample_indices, min_indices][is_lower]
        signature[is_lower] = (keys[min_indices] + splitmix64(level))[is_lower]
    return signature


def band_keys(signature: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one signed 64-bit LSH key for each band of consecutive samples."""
    hashes = splitmix64(
        signature + splitmix64(np.arange(len(signature), dtype=np.uint64))
    )
    return hashes.reshape(n_bands, -1).sum(axis=1).view(np.int64)


def intersection_weight(
    features: np.ndarray,
    weights: np.ndarray,
    other_features: np.ndarray,
    other_weights: np.ndarray,
) -> float:
    """Sum the minimum weight of each feature shared by two sorted, non-empty sets."""
    indices = np.minimum(
        np.searchsorted(other_features, features), len(other_features) - 1
    )
    is_shared = other_features[indices] == features
    return float(np.minimum(weights, other_weights[indices])[is_shared].sum())


def _hash_to_uniform(hashes: np.ndarray) -> np.ndarray:
    """Map the top 23 bits of each hash to a float strictly between 0 and 1."""
    return ((hashes >> 41).astype(np.int32).astype(np.float32) + 0.5) * 2.0**-23
