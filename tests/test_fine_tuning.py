"""Test that networks fine-tuned in the same task share forward passes without affecting each other's results."""

from dataclasses import asdict

import numpy as np

from hazecast.models import fine_tuning
from hazecast.models.learners import LSTM, ModelSpec
from hazecast.models.lstm import LstmStack


def test_same_shape_networks_are_batched_and_match_individual_results_exactly(
    monkeypatch,
):
    rng = np.random.default_rng(0)
    rows = []
    forward_calls = []
    original_forward = LstmStack.forward
    for seed, (hidden_size, n_samples) in enumerate(
        [(4, 40), (8, 33), (4, 100), (4, 1)]
    ):
        spec = ModelSpec(5, 24, hidden_size, 2, 0.0, 0.0001, 1, 15, 32, seed)
        rows.append(
            (
                asdict(spec),
                [rng.normal(size=5 * (n_samples + 24))],
                LSTM.model(spec).initial_weights(rng),
                [],
                0,
                0.0,
            )
        )
    individual_results = [next(fine_tuning._fine_tune_shards([row]))[1] for row in rows]
    monkeypatch.setattr(
        LstmStack,
        "forward",
        lambda *args: forward_calls.append(1) or original_forward(*args),
    )
    batched_results = dict(fine_tuning._fine_tune_shards(rows))
    assert all(
        all(map(np.array_equal, batched_results[i], expected))
        for i, expected in enumerate(individual_results)
    )
    assert len(forward_calls) == 4 + 2
