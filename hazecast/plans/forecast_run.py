"""Recurring job that ingests new sensor files, upserts forecasts and backfills their actual values."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.folders import Folder
from hazecast.operators.cleaning import filter_cities
from hazecast.operators.dataset import Dataset
from hazecast.operators.profiles import history_status
from hazecast.operators.skew import skew_aware_join
from hazecast.plans.checkpoints import CheckpointStore
from hazecast.plans.download import download, landing_tree
from hazecast.plans.ingest import FILE_KEY, ReadingsStore, landed_files
from hazecast.plans.series_store import SERIES
from hazecast.plans.serving import next_values, usable_networks, without_forecast
from hazecast.session import materialize, run_concurrently
from hazecast.settings import (
    CITY,
    DEFAULT_DATASET,
    FIRST_YEAR,
    LAST_YEAR,
    DatasetSettings,
)
from hazecast.sources.archive import Archive
from hazecast.sources.store import Table, write_tables

_BUILD_STATE_SCHEMA = "city string, files_digest bigint, status string, step interval day to second, n_rows bigint"
_FORECASTS_SCHEMA = """city string, ts timestamp_ntz, run_id bigint, last_pass int, last_value double, prediction double,
                first_pass int, first_prediction double, actual double"""


class ForecastRun:
    """Incremental forecast job whose tables live under ``dest``, with its landing tree and :class:`ReadingsStore`.

    ``built`` records a digest of the source files of each city's ``series`` and is written after the series. As a
    result, only cities with changed files are rebuilt, and rerunning a completed or interrupted pass is idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        dest: str,
        checkpoints: str,
        settings: DatasetSettings = DEFAULT_DATASET,
    ):
        self._folder = Folder(spark, dest)
        self._settings = settings
        self._readings = ReadingsStore(spark, dest)
        self._checkpoints = CheckpointStore(spark, checkpoints)
        self.series = Table(self._folder / "series", SERIES)
        self.built = Table.bucketed(self._folder / "built", _BUILD_STATE_SCHEMA, "city")
        self.forecasts = Table.bucketed(
            self._folder / "forecasts", _FORECASTS_SCHEMA, "city"
        )

    def from_archive(
        self,
        archive: Archive,
        catalog: DataFrame,
        pass_number: int,
        cities: Collection[str] | None = None,
        first_year: int = FIRST_YEAR,
        last_year: int = LAST_YEAR,
    ) -> None:
        """Download archive files, then run :meth:`from_landed_files`.

        Failed downloads are listed in ``download_report`` and retried on the next run.
        """
        landed_files = download(
            archive, catalog, self._folder.path, cities, first_year, last_year
        ).files
        self.from_landed_files(
            pass_number, cities, landed_files.filter("error IS NULL")
        )

    def from_landed_files(
        self,
        pass_number: int,
        cities: Collection[str] | None = None,
        digests: DataFrame | None = None,
    ) -> None:
        """Run forecast pass ``pass_number`` on the landed files.

        Unreadable files are listed in ``quarantine``, and cities without a forecast in ``unforecast``.
        """
        self._readings.merge(landed_files(landing_tree(self._folder), cities), digests)
        (checked_runs, networks), _ = run_concurrently(
            self._folder.spark,
            lambda: usable_networks(self._checkpoints.load(cities), self._settings),
            lambda: self._update_series(cities),
        )
        build_state = materialize(filter_cities(self.built.read(), cities))
        series = skew_aware_join(self.series.read(build_state), build_state, CITY)
        forecasts = next_values(series, networks, self._settings)
        self.forecasts.update(
            build_state,
            lambda existing: _with_actuals(
                _upsert_forecasts(existing, forecasts, pass_number), series, build_state
            ),
        )
        skipped_outputs = {
            "unforecast": without_forecast(build_state, checked_runs, forecasts)
        }
        write_tables(
            self._folder,
            skipped_outputs,
            build_state.select("city").union(checked_runs.select("city")),
            bucketed=skipped_outputs,
        )

    def _update_series(self, cities: Collection[str] | None) -> None:
        self.built.recover()
        files = materialize(
            filter_cities(self._readings.files.read(), cities).select(
                *FILE_KEY, "sha256"
            )
        )
        digests = files.groupBy("city").agg(
            F.expr("bit_xor(xxhash64(file_path, sha256)) AS files_digest")
        )
        stale_cities = materialize(
            digests.join(self.built.read(), digests.columns, "anti")
        )
        if stale_cities.isEmpty():
            return
        dataset = Dataset(
            self._readings.readings.read(
                skew_aware_join(files, stale_cities, CITY, "semi")
            ),
            settings=self._settings,
        )
        self.series.replace(dataset.fresh_series(), stale_cities)
        build_state = stale_cities.join(
            history_status(dataset, stale_cities), "city"
        ).join(dataset.lines.axes, "city", "left")
        self.built.upsert(materialize(build_state.drop("n_instants")), CITY)


def _upsert_forecasts(
    existing: DataFrame, forecasts: DataFrame, pass_number: int
) -> DataFrame:
    updates = forecasts.withColumn("last_pass", F.lit(pass_number))
    joined = existing.alias("old").join(updates.alias("new"), ["city", "ts"], "full")
    update_cols = ("run_id", "last_pass", "last_value", "prediction")
    return joined.selectExpr(
        *("city", "ts", "actual"),
        *[f"coalesce(new.{name}, old.{name}) AS {name}" for name in update_cols],
        "coalesce(first_pass, new.last_pass) AS first_pass",
        "coalesce(first_prediction, new.prediction) AS first_prediction",
    )


def _with_actuals(
    forecasts: DataFrame, series: DataFrame, cities: DataFrame
) -> DataFrame:
    """Recompute ``actual`` for ``cities`` from the value observed at each timestamp, ignoring imputed values."""
    observed = (
        series.filter("NOT imputed")
        .select("city", "ts", "value")
        .join(forecasts, ["city", "ts"], "semi")
    )
    flagged = forecasts.join(
        cities.select("city", F.lit(True).alias("is_current")), "city", "left"
    )
    return flagged.join(observed, ["city", "ts"], "left").withColumn(
        "actual", F.expr("IF(is_current, value, actual)")
    )
