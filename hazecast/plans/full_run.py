"""End-to-end job that trains networks from a landing tree and writes reports, summaries and checkpoints."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hazecast.folders import Folder
from hazecast.operators.dataset import Dataset
from hazecast.plans.checkpoints import (
    CITY_RUN_KEY,
    CheckpointStore,
    Runs,
    with_new_run_metadata,
)
from hazecast.plans.ingest import scan_readings
from hazecast.plans.reports import write_reports, run_summary
from hazecast.plans.training import train_and_score
from hazecast.session import run_concurrently
from hazecast.settings import (
    DEFAULT_DATASET,
    DEFAULT_TRAINING,
    DatasetSettings,
    TrainingSettings,
)
from hazecast.sources.store import Table, write_tables


@dataclass(frozen=True)
class FullRun:
    dataset: Dataset
    checkpoints: CheckpointStore
    reports: dict[str, Table]
    summary: Table
    untrained: Table


def train_report_and_save(
    spark: SparkSession,
    root: str,
    dest: str,
    cities: Collection[str] | None = None,
    training: TrainingSettings = DEFAULT_TRAINING,
    settings: DatasetSettings = DEFAULT_DATASET,
    file_format: str = "parquet",
) -> FullRun:
    """Read the landing tree at ``root``, train and compare five models per city, and save the results.

    Writes ``checkpoints``, ``reports`` and ``summary`` under ``dest``. Unreadable files are listed in ``quarantine``
    and cities without a network in ``untrained``. A rerun overwrites only the cities that it trains.
    """
    folder = Folder(spark, dest)
    dataset = Dataset(
        scan_readings(spark, root, dest, cities).records, settings=settings
    )
    comparison = train_and_score(dataset, dest, training)
    runs = Runs.of_networks(
        with_new_run_metadata(comparison.models),
        settings.parameter,
        comparison.history,
        comparison.forecasts,
    )
    checkpoints = CheckpointStore(spark, (folder / "checkpoints").path)

    def write_bucketed_table(name: str, df: DataFrame, scope: DataFrame) -> Table:
        return write_tables(folder, {name: df}, scope, bucketed=[name])[name]

    _, reports, summary, untrained = run_concurrently(
        spark,
        lambda: checkpoints.model_save(runs),
        lambda: write_reports(runs, (folder / "reports").path, file_format=file_format),
        lambda: write_bucketed_table(
            "summary", run_summary(runs.forecasts, CITY_RUN_KEY), runs.runs
        ),
        lambda: write_bucketed_table(
            "untrained", comparison.untrained, dataset.members
        ),
    )
    return FullRun(dataset, checkpoints, reports, summary, untrained)
