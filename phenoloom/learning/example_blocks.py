"""Training examples as sparse matrix blocks, with per-block aggregates computed for many models at once."""

import pickle
from collections.abc import Iterable, Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, TaskContext
from pyspark.sql import DataFrame

# Number of elements gathered per chunk during matrix multiplication, sized to fit in the CPU cache.
_GATHER_CHUNK_SIZE = 1 << 16


class Moments(NamedTuple):
    """Sums of a model's row weights, and each feature's weighted mean and sum of squared deviations."""

    negatives: float
    positives: float
    squares: float
    means: np.ndarray
    spreads: np.ndarray

    @property
    def total(self) -> float:
        """The total weight of all rows."""
        return self.negatives + self.positives

    def merge(self, other: Self) -> Self:
        """Combine the moments of two sets of rows. ``spreads`` stays exactly 0 for constant features."""
        if not other.total:
            return self
        ratio = other.total / (self.total + other.total)
        delta = other.means - self.means
        sums = (left + right for left, right in zip(self[:3], other[:3], strict=True))
        return Moments(
            *sums,
            self.means + ratio * delta,
            self.spreads + other.spreads + self.total * ratio * delta**2
        )


class _TiledSparseMatrix(NamedTuple):
    """A sparse matrix stored as ``(rows, indices, values)`` tiles, with one tile column per matrix row.

    Indices are 1-based, and 0 pads a tile's rows to equal length. ``values`` is ``None`` for all-ones tiles.
    """

    tiles: list[tuple[np.ndarray, np.ndarray, np.ndarray | None]]

    @classmethod
    def of(cls, rows: np.ndarray, columns: np.ndarray, values: np.ndarray) -> Self:
        """Build a matrix from coordinate (COO) entries sorted by row."""
        indices = (
            columns.astype(np.min_scalar_type(int(columns.max(initial=0)) + 1)) + 1
        )
        tiles = []
        for all_ones, mask in (
            (True, values == 1),
            (False, (values != 1) & (values != 0)),
        ):
            lengths = np.bincount(rows[mask])
            positions = np.flatnonzero(mask)
            starts = lengths.cumsum() - lengths
            nonempty_rows = np.flatnonzero(lengths).astype(np.int32)
            length_buckets = np.ceil(4 * np.log2(lengths[nonempty_rows]))
            for bucket in np.unique(length_buckets):
                tile_rows = nonempty_rows[length_buckets == bucket]
                offsets = np.arange(lengths[tile_rows].max())[:, None]
                entries = positions.take(starts[tile_rows] + offsets, mode="clip")
                valid = offsets < lengths[tile_rows]
                tiles.append(
                    (
                        tile_rows,
                        indices[entries] * valid,
                        None if all_ones else values[entries] * valid,
                    )
                )
        return cls(tiles)

    def add_product(
        self, dense: np.ndarray, out: np.ndarray, squared: bool = False
    ) -> np.ndarray:
        """Add ``self @ dense`` to ``out`` in place. If ``squared``, use the element-wise square of this matrix."""
        num_cols = dense.shape[1]
        padded = np.vstack([np.zeros(num_cols), dense])
        for rows, indices, values in self.tiles:
            product = np.empty((len(rows), num_cols))
            step = max(1, _GATHER_CHUNK_SIZE // (len(indices) * num_cols))
            for start in range(0, len(rows), step):
                chunk = slice(start, start + step)
                gathered = padded.take(indices[:, chunk], axis=0)
                if values is not None:
                    gathered *= values[:, chunk, None].astype(float) ** (
                        2 if squared else 1
                    )
                gathered.sum(axis=0, out=product[chunk])
            out[rows] += product
        return out

    def excerpt(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Extract a dense submatrix. ``rows`` and ``columns`` must be in ascending order."""
        dense = np.zeros((len(rows), len(columns)))
        target_indices = columns + 1
        for tile_rows, indices, values in self.tiles:
            matches = np.nonzero(
                np.isin(indices, target_indices) & np.isin(tile_rows, rows)
            )
            positions = rows.searchsorted(
                tile_rows[matches[1]]
            ), target_indices.searchsorted(indices[matches])
            dense[positions] = 1.0 if values is None else values[matches]
        return dense


class _Batch(NamedTuple):
    """A patient-by-feature matrix and its transpose. ``stakes`` holds per-model row weights, negated for label 0."""

    by_patient: _TiledSparseMatrix
    by_feature: _TiledSparseMatrix
    stakes: np.ndarray

    def moments(self, num_features: int) -> Iterator[Moments]:
        row_weights = np.abs(self.stakes, dtype=float)
        all_sums, all_sq_sums = (
            self.by_feature.add_product(
                row_weights, np.zeros((num_features, self.stakes.shape[1])), squared
            ).T.copy()
            for squared in (False, True)
        )
        for signed, weights, sums, sq_sums in zip(
            self.stakes.T, row_weights.T, all_sums, all_sq_sums, strict=True
        ):
            means = sums / (weights.sum() or 1.0)
            sq_deviations = sq_sums - sums * means
            # Rounding error dominates for near-constant features, so recompute them shifted by their first value.
            unstable = np.flatnonzero(sq_deviations < 1e-6 * sq_sums)
            if len(unstable):
                train_rows = np.flatnonzero(weights)
                values = self.by_feature.excerpt(unstable, train_rows).T
                means[unstable] = values[0] + np.average(
                    values - values[0], axis=0, weights=weights[train_rows]
                )
                sq_deviations[unstable] = (
                    weights[train_rows] @ (values - means[unstable]) ** 2
                )
            yield Moments(
                weights @ (signed < 0),
                weights @ (signed > 0),
                weights @ weights,
                means,
                sq_deviations,
            )


class Block(NamedTuple):
    """One partition's patients. Feature indices are positions in ``columns``, the features present in the block."""

    columns: np.ndarray
    batches: list[_Batch]

    def moments(self, num_models: int) -> list[Moments]:
        """Compute the moments of each model's training rows."""
        zeros = np.zeros(len(self.columns))
        merged = [Moments(0.0, 0.0, 0.0, zeros, zeros)] * num_models
        for batch in self.batches:
            merged = list(map(Moments.merge, merged, batch.moments(len(zeros))))
        return merged

    def losses(
        self, models: list[int], weights: np.ndarray, intercepts: np.ndarray
    ) -> Iterator[tuple]:
        """Compute each model's total logistic loss and the gradients for its intercept and column of ``weights``."""
        losses = np.zeros(len(models))
        intercept_grads = np.zeros(len(models))
        weight_grads = np.zeros(weights.shape)
        for batch in self.batches:
            signed_weights = batch.stakes.take(models, axis=1)
            error_logits = batch.by_patient.add_product(
                weights, np.full(signed_weights.shape, intercepts)
            )
            error_logits *= -np.sign(signed_weights)
            # Use the odds of the less likely label to avoid overflow.
            odds = np.exp(-np.abs(error_logits))
            loss = np.log1p(odds) + np.maximum(error_logits, 0.0)
            losses += np.einsum("ij,ij->j", loss, np.abs(signed_weights, dtype=float))
            residual = np.maximum(odds, error_logits > 0) / (1 + odds)
            residual *= -signed_weights
            intercept_grads += residual.sum(axis=0)
            batch.by_feature.add_product(residual, weight_grads)
        return zip(
            losses, intercept_grads, np.ascontiguousarray(weight_grads.T), strict=True
        )


def build_example_blocks(df: DataFrame, partitions: int) -> RDD:
    """Convert ``(indices, values, stakes)`` rows into one block per partition, keyed by partition index."""
    batches = df.mapInArrow(_pack_batches, "source int, number int, batch binary").rdd
    rdd = batches.map(
        lambda row: ((row.source + row.number) % partitions, tuple(row))
    ).partitionBy(partitions, int)
    return rdd.mapPartitionsWithIndex(_assemble_block, preservesPartitioning=True)


def _pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {"source": pa.int32(), "number": pa.int32(), "batch": pa.binary()}
    )
    for batch_id, batch in enumerate(filter(len, batches)):
        indices, values, signed_weights = (
            batch[name].flatten().to_numpy() for name in ("indices", "values", "stakes")
        )
        lengths = batch["indices"].value_lengths().to_numpy()
        payload = pickle.dumps(
            (
                lengths,
                indices,
                _downcast_if_lossless(values),
                _downcast_if_lossless(signed_weights).reshape(len(batch), -1),
            )
        )
        yield pa.record_batch(
            [[TaskContext.get().partitionId()], [batch_id], [payload]], schema=schema
        )


def _downcast_if_lossless(values: np.ndarray) -> np.ndarray:
    """Downcast an array to int8 if the conversion is lossless; otherwise return it unchanged."""
    downcast = np.nan_to_num(values).clip(-127, 127).astype(np.int8)
    return downcast if np.array_equal(downcast, values) else values


def _assemble_block(number: int, dealt: Iterable[tuple]) -> Iterator[tuple[int, Block]]:
    decoded = {
        (partition_id, batch_id): pickle.loads(payload)
        for _, (partition_id, batch_id, payload) in dealt
    }
    seen = np.zeros(
        max(
            (indices.max(initial=0) for _, indices, _, _ in decoded.values()), default=0
        )
        + 1,
        dtype=bool,
    )
    for _, indices, _, _ in decoded.values():
        seen[indices] = True
    local_indices = (seen.cumsum() - seen).astype(np.min_scalar_type(seen.sum()))
    batches = []
    for lengths, indices, values, signed_weights in map(decoded.pop, sorted(decoded)):
        features = local_indices[indices]
        patients = np.arange(len(lengths)).repeat(lengths)
        order = np.argsort(features, kind="stable")
        by_feature = _TiledSparseMatrix.of(
            features[order], patients[order], values[order]
        )
        batches.append(
            _Batch(
                _TiledSparseMatrix.of(patients, features, values),
                by_feature,
                signed_weights,
            )
        )
    yield number, Block(np.flatnonzero(seen), batches)
