"""Approximate Euclidean silhouette scores with a guaranteed error bound and no all-pairs distances.

MLlib's evaluator avoids pairwise comparisons by using squared distances, a different metric. Here
each cluster is aggregated into grid cells scaled to its own spread. A point's mean distance to a
cell with mean m and variance v lies between |x - m| and sqrt(|x - m|^2 + v), even if the point is
in that cell. This bounds every score, and grids are refined until the error bound of each
cluster's mean score is within the tolerance.
"""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.learning.kmeans import Points
from riskloom.operators.columns import aliased, stack
from riskloom.operators.joins import join_summary
from riskloom.sources.workspace import create_local_dataframe, settle

TOLERANCE = 0.02

# Initial grid cell width, as a fraction of the cluster's root mean square radius.
_INITIAL_CELL_WIDTH = 1 / 3
_MIN_RADIUS = 1e-9

# Cell limit across all clusters. Exceeding it raises an error instead of reducing accuracy.
_MAX_CELLS = 1_000_000

# Small enough for a batch of distances to fit in the CPU cache.
_DISTANCE_BATCH_SIZE = 2**16
_EPSILON = 1e-13

_CLUSTER_KEYS = ["clustering", "cluster"]


def silhouettes(
    points: Points, clusterings: Mapping[str, Column], tolerance: float = TOLERANCE
) -> DataFrame:
    """Compute ``size``, mean ``silhouette`` and ``error_bound`` per ``clustering`` and ``cluster``.

    Each clustering must be a non-null integer expression. Points in singleton clusters score 0, as
    do all points of a clustering with only one cluster.
    """
    coordinates = points.coordinates
    labelled_df = points.rows.select(*coordinates, *aliased(clusterings))
    members_df = stack(points.rows, clusterings, "clustering", coordinates)
    members_df = members_df.withColumnRenamed("value", "cluster")
    radius = F.greatest(F.sqrt(_variance(coordinates)), F.lit(_MIN_RADIUS)).alias(
        "radius"
    )
    members_df = join_summary(
        members_df, settle(members_df.groupBy(_CLUSTER_KEYS).agg(radius)), _CLUSTER_KEYS
    )
    results, pending, cell_width = [], set(clusterings), _INITIAL_CELL_WIDTH
    while pending:
        cells = _aggregate_cells(
            members_df.where(F.col("clustering").isin(*pending)),
            coordinates,
            cell_width,
        )
        scores_df = _score_points(labelled_df, coordinates, cells)
        rows = scores_df.collect()
        pending = {row["clustering"] for row in rows if row["error_bound"] > tolerance}
        results += [row for row in rows if row["clustering"] not in pending]
        cell_width /= 2
    return create_local_dataframe(labelled_df.sparkSession, results, scores_df.schema)


def mean_silhouette() -> Column:
    """Return an aggregate for the size-weighted mean score over the rows of ``silhouettes``."""
    return F.sum(F.col("silhouette") * F.col("size")) / F.sum("size")


def _variance(coordinates: tuple[str, ...]) -> Column:
    return sum(F.var_pop(name) for name in coordinates)


def _aggregate_cells(
    members_df: DataFrame, coordinates: tuple[str, ...], cell_width: float
) -> pd.DataFrame:
    """Compute the point count, total variance and mean per cluster and grid cell."""
    cell_keys = (
        F.rint(F.col(name) / (F.col("radius") * cell_width)) + 0.0
        for name in coordinates
    )
    cells = (
        members_df.groupBy(*_CLUSTER_KEYS, *cell_keys)
        .agg(
            F.count("*").alias("size"),
            _variance(coordinates).alias("variance"),
            *(F.avg(name).alias(name) for name in coordinates),
        )
        .select(*_CLUSTER_KEYS, "size", "variance", *coordinates)
        .limit(_MAX_CELLS + 1)
        .toArrow()
        .to_pandas()
    )
    if len(cells) > _MAX_CELLS:
        raise ValueError(
            "There are too many clusters for a silhouette within this tolerance"
        )
    return cells


def _score_points(
    labelled_df: DataFrame, coordinates: tuple[str, ...], cells: pd.DataFrame
) -> DataFrame:
    """Score all points for each clustering in ``cells`` in one pass and aggregate by cluster."""
    scorers = {
        name: _make_scorer(group, coordinates)
        for name, group in cells.groupby("clustering")
    }

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = np.column_stack([batch[name].to_numpy() for name in coordinates])
            for name, scorer in scorers.items():
                scores, errors = scorer(block, batch[name].to_numpy())
                columns = [pa.repeat(name, len(block)), batch[name], scores, errors]
                yield pa.record_batch(
                    columns, ["clustering", "cluster", "score", "error"]
                )

    schema = "clustering string, cluster int, score double, error double"
    aggs = {
        "size": F.count("*"),
        "silhouette": F.avg("score"),
        "error_bound": F.avg("error"),
    }
    return (
        labelled_df.mapInArrow(score_batches, schema)
        .groupBy(_CLUSTER_KEYS)
        .agg(*aliased(aggs))
    )


def _make_scorer(
    cells: pd.DataFrame, coordinates: tuple[str, ...]
) -> Callable[..., tuple]:
    """Build a function that maps points and their cluster labels to scores and error bounds."""
    cells = cells.sort_values(["cluster", *coordinates])
    cluster_ids, cluster_offsets = np.unique(
        cells["cluster"].to_numpy(), return_index=True
    )
    means = cells[list(coordinates)].to_numpy()
    cell_sizes = cells["size"].to_numpy(float)
    cluster_sizes = np.add.reduceat(cell_sizes, cluster_offsets)
    # (x, |x|^2, 1) @ cell_terms is the squared distance to each cell's mean times its squared size.
    norm_terms = np.vstack([np.ones(len(means)), (means**2).sum(axis=1)]) * (
        1 - _EPSILON
    )
    cell_terms = np.vstack([-2 * means.T, norm_terms]) * cell_sizes**2
    scaled_variances = cells["variance"].to_numpy() * cell_sizes**2
    scaled_variances[cells["variance"].to_numpy() < _EPSILON**2] = 0
    # Variance along the direction from a point to a cell averages out; only the orthogonal
    # component adds to the mean distance.
    orthogonal_fraction = 1 - 1 / len(coordinates)

    def sum_distance_bounds(block):
        sq_dist = (
            np.column_stack([block, (block**2).sum(axis=1), np.ones(len(block))])
            @ cell_terms
        )
        np.maximum(sq_dist, 0, out=sq_dist)
        bounds = (np.sqrt(sq_dist), np.sqrt(sq_dist + scaled_variances))
        return np.stack(
            [np.add.reduceat(bound, cluster_offsets, axis=1) for bound in bounds]
        )

    def score_block(block, labels):
        row_idx = np.arange(len(block))
        cluster_idx = np.searchsorted(cluster_ids, labels)

        def score(intra_sums, inter_sums):
            mean_dists = inter_sums / cluster_sizes
            mean_dists[row_idx, cluster_idx] = np.inf
            inter_dist = mean_dists.min(axis=1)
            with np.errstate(divide="ignore", invalid="ignore"):
                intra_dist = intra_sums[row_idx, cluster_idx] / (
                    cluster_sizes[cluster_idx] - 1
                )
                return np.nan_to_num(
                    (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist)
                )

        chunks = np.array_split(
            block, 1 + len(block) * len(cell_sizes) // _DISTANCE_BATCH_SIZE
        )
        lower, upper = np.concatenate(
            [sum_distance_bounds(chunk) for chunk in chunks], axis=1
        )
        estimate = lower + orthogonal_fraction * (upper - lower)
        scores = score(estimate, estimate)
        return scores, np.maximum(
            score(lower, upper) - scores, scores - score(upper, lower)
        )

    return score_block
