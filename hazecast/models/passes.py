"""Sample batching, shuffling, prediction and validation helpers that run inside a Spark task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from hazecast.functions.shuffling import shuffled_places
from hazecast.models.learners import Learner, Model, ModelSpec

# Large enough to amortize NumPy's call overhead, small enough to fit in the CPU cache.
_SCORING_BATCH_SIZE = 128
_SHUFFLE_BLOCK_SIZE = 8_192
_GATHER_BLOCK_SIZE = 1_024

Chunks = Sequence[np.ndarray]


@dataclass(frozen=True)
class Samples:
    """A subset of sliding ``windows``, indexed by ``chosen``. Each holds a sample's input rows and target row."""

    windows: np.ndarray
    chosen: np.ndarray

    @classmethod
    def of_chunks(cls, chunks: Chunks, sequence_length: int, n_inputs: int) -> Samples:
        """Build samples from flattened chunks, as overlapping views of their rows."""
        rows = np.concatenate(chunks).reshape(-1, n_inputs)
        bounds = np.cumsum([0] + [len(chunk) // n_inputs for chunk in chunks])
        starts = np.concatenate(
            [
                np.arange(start, end - sequence_length)
                for start, end in zip(bounds, bounds[1:])
            ]
        )
        return cls.of_rows(rows, sequence_length, starts)

    @classmethod
    def of_rows(
        cls, rows: np.ndarray, sequence_length: int, starts: np.ndarray
    ) -> Samples:
        return cls(
            sliding_window_view(rows, sequence_length + 1, axis=0).swapaxes(1, 2),
            starts,
        )

    def as_rows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature rows used by these samples, without repeats, and each sample's start offset."""
        row_indices = np.unique(self.chosen[:, None] + np.arange(self.windows.shape[1]))
        window_indices = np.minimum(row_indices, len(self.windows) - 1)
        return self.windows[
            window_indices, row_indices - window_indices
        ], np.searchsorted(row_indices, self.chosen)

    def __len__(self) -> int:
        return len(self.chosen)

    def __getitem__(self, index: np.ndarray | slice) -> Samples:
        return Samples(self.windows, self.chosen[index])

    def batches(self, batch_size: int) -> list[Samples]:
        return [
            self[start : start + batch_size]
            for start in range(0, len(self), batch_size)
        ]

    def gathered(self, batch_size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each batch's inputs and targets, copying them from the windows in multi-batch blocks."""
        for block in self.batches(
            max(_GATHER_BLOCK_SIZE // batch_size, 1) * batch_size
        ):
            inputs, targets = block.inputs, block.targets
            for start in range(0, len(targets), batch_size):
                yield inputs[start : start + batch_size], targets[
                    start : start + batch_size
                ]

    @property
    def inputs(self) -> np.ndarray:
        return self.windows[self.chosen, :-1]

    @property
    def targets(self) -> np.ndarray:
        return self.windows[self.chosen, -1, 0]


def get_scoring_batch_size(batch_size: int) -> int:
    """Return the number of validation samples per forward pass, always a multiple of ``batch_size``."""
    return max(_SCORING_BATCH_SIZE // batch_size, 1) * batch_size


def predict(
    model: Model,
    weights: np.ndarray,
    samples: Samples,
    batch_size: int = _SCORING_BATCH_SIZE,
) -> np.ndarray:
    return np.concatenate(
        [
            model.forward(weights, batch.inputs)[0]
            for batch in samples.batches(batch_size)
        ]
    )


def iter_epoch_permutations(
    n_samples: int, seed: int, epochs: Sequence[int]
) -> Iterator[np.ndarray]:
    """Yield each epoch's sample order, matching :func:`~hazecast.operators.sequences.assign_batches`."""
    for epoch_block in batched(epochs, max(_SHUFFLE_BLOCK_SIZE // n_samples, 1)):
        yield from np.argsort(
            shuffled_places(
                np.arange(n_samples), n_samples, seed, np.array(epoch_block)[:, None]
            )
        )


def get_epoch_permutation(n_samples: int, seed: int, epoch: int) -> np.ndarray:
    return next(iter_epoch_permutations(n_samples, seed, [epoch]))


def compute_validation_losses(
    learner: Learner, spec: ModelSpec, weights: np.ndarray, samples: Samples
) -> list[float]:
    """Compute per-batch losses in chronological order, in double precision and without dropout."""
    predictions = predict(
        learner.model(spec),
        weights.astype(np.float64),
        samples,
        get_scoring_batch_size(spec.batch_size),
    )
    targets, size = samples.targets, spec.batch_size
    return [
        learner.loss(predictions[i : i + size], targets[i : i + size])[0]
        for i in range(0, len(samples), size)
    ]
