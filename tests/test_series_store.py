"""Test that incremental series merges match a full rebuild and rewrite only the blocks a delivery can affect."""

import pytest

from hazecast.plans import series_store
from hazecast.plans.series_store import SeriesStore
from hazecast.queries import series_sql
from hazecast.sources.store import Table
from tests.compare import assert_matches_sql, assert_same_rows, snapshot_files
from tests.made_up import (
    HOUR,
    START,
    frame,
    make_reading,
    make_regular_readings,
    generate_daily_cycle,
    write_tables,
)

# More than a year of hourly readings, with a gap that covers an entire 1,000-row block.
HISTORY = [
    row
    for i, row in enumerate(make_regular_readings("A", generate_daily_cycle(10_000)))
    if not 1_900 < i < 3_100
]


class SeriesMergeHarness:
    def __init__(self, spark, base_dir):
        self.spark = spark
        self.home = base_dir
        self.rows = {}
        self.store = SeriesStore(spark, str(base_dir), block_rows=1_000)

    def merge(self, delivery_id, rows):
        """Merge a delivery, check it against a full rebuild, and return the change counts and written block IDs."""
        files_before, self.rows[delivery_id] = (
            snapshot_files(self.home / "series"),
            rows,
        )
        changes = self.store.merge(
            frame(self.spark, "readings", rows), delivery_id
        ).collect()
        all_readings_dir = write_tables(
            self.home / "all", {"readings": sum(self.rows.values(), [])}
        )
        assert_matches_sql(
            self.store.series.read(), all_readings_dir, series_sql.REGULAR_SERIES
        )
        written_paths = (
            snapshot_files(self.home / "series").keys() - files_before.keys()
        )
        return changes, {
            int(path.split("/")[1].split("=")[1])
            for path in written_paths
            if path.startswith("city")
        }


@pytest.fixture
def deliveries(spark, tmp_path):
    (harness := SeriesMergeHarness(spark, tmp_path)).merge("history", HISTORY)
    return harness


def test_late_readings_rewrite_only_blocks_between_adjacent_observations(deliveries):
    # Corrupt the later year's totals partition to verify that it is not read.
    for file in max((deliveries.home / "totals/city=A").iterdir()).glob("*.parquet"):
        file.write_bytes(b"damaged")
    assert deliveries.merge("one", [make_reading("A", START + 4_500 * HOUR, 99.0)]) == (
        [("A", 0, 1, 0)],
        {4},
    )
    assert deliveries.merge(
        "in the outage", [make_reading("A", START + 2_500 * HOUR, 99.0)]
    )[1] == {1, 2, 3}
    assert deliveries.merge("in the outage", []) == ([("A", 0, 1_199, 0)], {1, 2, 3})


def test_merge_extends_shifts_and_restores_time_grid(deliveries):
    assert deliveries.merge(
        "next", [make_reading("A", START + 11_200 * HOUR, None)]
    ) == ([("A", 1_201, 0, 0)], {10, 11})
    changes, _ = deliveries.merge("next", [make_reading("A", START - 1.5 * HOUR, 5.0)])
    assert_same_rows(changes, [("A", 10_001, 0, 11_201)])
    assert deliveries.merge("next", [])[1] == set(
        range(11)
    ), "the last block is emptied"


def test_next_merge_recovers_from_interrupted_merge(deliveries, monkeypatch):
    def interrupt_index_upsert(table, *args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "upsert", interrupt_index_upsert)
        deliveries.merge("stopped", [make_reading("A", START - 3_000 * HOUR, 5.0)])
    deliveries.merge("stopped", make_regular_readings("B", generate_daily_cycle(300)))


def test_delivery_totals_are_aggregated_once(spark, tmp_path, monkeypatch):
    row_counts = []
    original_merge_totals = series_store.merge_totals
    monkeypatch.setattr(
        series_store,
        "merge_totals",
        lambda totals_df: row_counts.append(totals_df.count())
        or original_merge_totals(totals_df),
    )
    SeriesMergeHarness(spark, tmp_path).merge(
        "first", make_regular_readings("A", generate_daily_cycle(300))
    )
    assert sum(row_counts) == 300
