"""Test that independent steps run concurrently, so each can use cores that the other leaves idle."""

from threading import Barrier

import pytest

from hazecast.operators.dataset import Dataset
from hazecast.plans.checkpoints import CheckpointStore
from hazecast.queries.index import all_queries


class StepsOverlapped(Exception):
    """Raised when both steps are running concurrently."""


@pytest.fixture
def meet():
    """Return a stub for two steps that waits on a barrier and aborts the job once both have started."""
    barrier = Barrier(2, timeout=120)

    def wait_and_raise(*_):
        barrier.wait()
        raise StepsOverlapped

    return wait_and_raise


def test_forecast_prepares_series_concurrently_with_checkpoint_save(
    spark, odd_folder, monkeypatch, meet
):
    monkeypatch.setattr(CheckpointStore, "model_save", meet)
    monkeypatch.setattr(Dataset, "series", property(meet))
    with pytest.raises(StepsOverlapped):
        all_queries()["checkpoint_forecast"](spark, odd_folder)


def test_monitor_prepares_backfill_series_concurrently_with_run_registration(
    spark, odd_folder, monkeypatch, meet
):
    monkeypatch.setattr(CheckpointStore, "model_save", meet)
    monkeypatch.setattr(Dataset, "series", property(meet))
    with pytest.raises(StepsOverlapped):
        all_queries()["checkpoint_monitor"](spark, odd_folder)
