"""The data preparation pipeline, from raw readings to scaled samples."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.operators.cleaning import (
    filter_cities,
    filter_parameter,
    mean_by_timestamp,
)
from hazecast.operators.features import (
    FEATURES,
    chronological_split,
    fit_scaler,
    apply_scaler,
    series_features,
)
from hazecast.operators.filling import build_regular_series
from hazecast.operators.grid import Timelines, filter_min_history, build_timelines
from hazecast.operators.resampling import with_covariates
from hazecast.operators.sequences import build_sequence_chunks
from hazecast.session import materialize, configure_grouping_tasks
from hazecast.settings import CITY, DEFAULT_DATASET, DatasetSettings, Keys


@dataclass(frozen=True, eq=False)
class Dataset:
    """All series in ``readings``, one per value of ``keys``, at every stage of preparation.

    ``readings`` must have the key columns, ``datetime``, ``parameter`` and ``value``. Stages with
    several downstream consumers are computed on first access and materialized to scratch storage, so
    the pollutant's readings are decoded once, however many models are fitted and scored.
    """

    readings: DataFrame
    keys: Keys = CITY
    settings: DatasetSettings = DEFAULT_DATASET
    covariates: Sequence[str] = ()

    def __post_init__(self) -> None:
        if (
            not isinstance(self.settings.parameter, str)
            and "parameter" not in self.keys
        ):
            raise ValueError(
                "several pollutants need 'parameter' among the keys, or they would be averaged"
            )

    def for_cities(self, cities: Collection[str] | None) -> Dataset:
        """Return this dataset filtered to the given cities; ``None`` keeps all."""
        return (
            self
            if cities is None
            else replace(self, readings=filter_cities(self.readings, cities))
        )

    @property
    def features(self) -> tuple[str, ...]:
        return (*FEATURES, *self.covariates)

    @cached_property
    def members(self) -> DataFrame:
        """The distinct keys with any readings. A job on this dataset overwrites the results for these keys.

        They come from a separate scan of the key columns, so the main scan can skip other pollutants.
        """
        readings = self.readings
        if "parameter" in self.keys:
            readings = filter_parameter(readings, self.settings.parameter)
        return materialize(readings.select(*self.keys).distinct())

    @cached_property
    def lines(self) -> Timelines:
        """The per-timestamp means and time grid of each series that meets the minimum history."""
        readings = filter_parameter(self.readings, self.settings.parameter)
        instants = mean_by_timestamp(
            readings, self.keys, configure_grouping_tasks(readings)
        )
        return filter_min_history(
            build_timelines(instants, self.keys), self.settings.min_instants
        )

    def fresh_series(self) -> DataFrame:
        """Return the rows of :attr:`series` without materializing them, which is cheaper for a single read."""
        return chronological_split(self._filled(), self.settings)

    @cached_property
    def series(self) -> DataFrame:
        """The gap-filled series in original units, with splits assigned."""
        return chronological_split(materialize(self._filled()), self.settings)

    def prepare(self) -> tuple[DataFrame, DataFrame]:
        """Eagerly compute :attr:`members` and :attr:`series`, e.g. to use cores left idle by another job."""
        return self.members, self.series

    def _filled(self) -> DataFrame:
        series = build_regular_series(self.lines)
        return (
            with_covariates(series, self.lines, self.readings, self.covariates)
            if self.covariates
            else series
        )

    @cached_property
    def scaler(self) -> DataFrame:
        return materialize(
            fit_scaler(series_features(self.series), self.keys, self.features)
        )

    def scaled(self, *splits: str, scaler: DataFrame | None = None) -> DataFrame:
        """Return standardized features for the given splits (default all), using ``scaler`` or the dataset's own."""
        df = self.series.filter(F.col("split").isin(*splits)) if splits else self.series
        scaler = self.scaler if scaler is None else scaler
        return apply_scaler(series_features(df), scaler, self.keys, self.features)

    def chunks(self, *splits: str, scaler: DataFrame | None = None) -> DataFrame:
        """Return the samples of the given splits, packed into chunks."""
        scaled = self.scaled(*splits, scaler=scaler)
        return build_sequence_chunks(
            scaled, self.keys, self.features, self.settings.sequence_length
        )
