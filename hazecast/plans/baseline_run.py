"""Resumable pipeline that downloads archive files and computes baseline error metrics."""

from __future__ import annotations

import hashlib
from collections.abc import Collection
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.folders import Folder
from hazecast.operators.baselines import baseline_forecasts
from hazecast.operators.cleaning import filter_cities
from hazecast.operators.dataset import Dataset
from hazecast.operators.metrics import error_metrics
from hazecast.operators.profiles import history_status
from hazecast.plans.download import download, download_report, landing_tree
from hazecast.plans.ingest import ReadingsStore, landed_files
from hazecast.session import materialize, run_concurrently
from hazecast.settings import (
    CITY,
    DEFAULT_DATASET,
    FIRST_YEAR,
    LAST_YEAR,
    DatasetSettings,
)
from hazecast.sources.archive import Archive
from hazecast.sources.store import Table

STAGES = ("download", "consolidate", "compare")

_METRICS_SCHEMA = "city string, model string, n bigint, mae double, rmse double, r2 double, n_files bigint"
_REJECTED_SCHEMA = "city string, n_instants bigint, status string"
_INCOMPLETE_SCHEMA = "city string, n_failed bigint, error string"


def _get_or_create_run_folder(folder: Folder, run_args: object) -> Folder:
    """Return the stage marker folder of the unfinished run with these arguments, or a new one if there is none."""
    runs_folder = (
        folder / "_stages" / hashlib.sha256(repr(run_args).encode()).hexdigest()[:16]
    )
    return next(
        run_folder
        for run_number in count(1)
        if not (run_folder := runs_folder / str(run_number)).has(STAGES[-1])
    )


def run_baseline_pipeline(
    archive: Archive,
    catalog: DataFrame,
    dest: str,
    cities: Collection[str] | None = None,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    settings: DatasetSettings = DEFAULT_DATASET,
    stop_after: str = STAGES[-1],
) -> Table:
    """Run the :data:`STAGES` through ``stop_after`` and return the table ``<dest>/metrics``.

    Each stage reads only the previous stage's stored output and writes a completion marker. On restart,
    an unfinished run resumes after its last marker, while a finished run starts from scratch.
    Unreadable files are recorded in ``quarantine``, and cities without a series in ``rejected``. If downloads
    fail, the affected cities are listed in ``incomplete`` and no markers are written, so a restart retries them.
    """
    spark = catalog.sparkSession
    folder = Folder(spark, dest)
    store = ReadingsStore(spark, dest)
    metrics = Table.bucketed(folder / "metrics", _METRICS_SCHEMA, "city")
    rejected = Table.bucketed(folder / "rejected", _REJECTED_SCHEMA, "city")
    incomplete = Table.bucketed(folder / "incomplete", _INCOMPLETE_SCHEMA, "city")

    def filter_to_scope(df: DataFrame) -> DataFrame:
        return filter_cities(df, cities).filter(
            F.col("year").between(first_year, last_year)
        )

    def get_download_failures() -> DataFrame:
        report = filter_to_scope(download_report(folder).read()).join(
            catalog, ["city", "sensor_id"], "semi"
        )
        aggregates = [
            F.sum("n_failed").alias("n_failed"),
            F.min("error").alias("error"),
        ]
        return report.filter("n_failed > 0").groupBy("city").agg(*aggregates)

    def compare_baselines() -> None:
        dataset = Dataset(filter_to_scope(store.readings.read()), settings=settings)
        readable_file_counts = (
            filter_to_scope(store.files.read())
            .groupBy("city")
            .agg(F.expr("count_if(status = 'ok') AS n_files"))
        )
        scores = error_metrics(baseline_forecasts(dataset.series)).join(
            readable_file_counts, "city"
        )
        status = materialize(history_status(dataset, filter_cities(catalog, cities)))
        run_concurrently(
            spark,
            lambda: metrics.upsert(scores, CITY, status),
            lambda: rejected.upsert(
                status.filter("status NOT IN ('ok', 'no_sequences')"), CITY, status
            ),
            lambda: incomplete.upsert(get_download_failures(), CITY, status),
        )

    stage_functions = {
        "download": lambda: download(
            archive, catalog, dest, cities, first_year, last_year
        ),
        "consolidate": lambda: store.load(
            landed_files(landing_tree(folder), cities, (first_year, last_year))
        ),
        "compare": compare_baselines,
    }
    run_folder = _get_or_create_run_folder(
        folder, (cities and sorted(cities), first_year, last_year, settings)
    )
    for stage in STAGES[: STAGES.index(stop_after) + 1]:
        if not run_folder.has(stage):
            stage_functions[stage]()
            if run_folder.has(STAGES[0]) or get_download_failures().isEmpty():
                run_folder.mark(stage)
    return metrics
