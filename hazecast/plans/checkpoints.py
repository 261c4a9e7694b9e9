"""Model registry that stores every city's training runs and the checkpoint of its current run."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazecast.folders import Folder
from hazecast.models.saved import networks_to_tensors, get_latest_runs
from hazecast.operators.cleaning import create_cities_df
from hazecast.operators.features import FEATURES, SCALER_TYPE
from hazecast.operators.metrics import error_metrics, unpivot_metrics
from hazecast.operators.skew import skew_aware_join
from hazecast.session import materialize, run_concurrently
from hazecast.settings import Keys
from hazecast.sources.store import Table
from hazecast.sources.tables import SCHEMAS, read_table
from hazecast.sources.tensor_store import TENSOR_REFS_TYPE, TensorStore

CITY_RUN_KEY: Keys = ("city", "run_id")

# Preprocessing metadata for a run. Externally produced runs may lack these columns.
_PREPROCESSING_COLUMN_TYPES = {
    "parameter": "string",
    "sequence_length": "int",
    "n_inputs": "int",
    "scaler": SCALER_TYPE,
}
_VERSIONING_SCHEMA = f"version int, service_until timestamp_ntz, replaced_run_id bigint, tensors {TENSOR_REFS_TYPE}"
_RUNS_SCHEMA = ", ".join(
    [
        SCHEMAS["saved_runs"],
        *map(" ".join, _PREPROCESSING_COLUMN_TYPES.items()),
        _VERSIONING_SCHEMA,
    ]
)
_IS_CURRENT_EXPR = "service_until IS NULL"
_METRICS_SCHEMA = "city string, run_id bigint, model string, n bigint, mae double, rmse double, r2 double"


@dataclass(frozen=True)
class Runs:
    """Training runs and their artifacts, linked by ``run_id``.

    Runs that share a network may set ``tensors_of`` to the ID of the run that owns the ``tensors``.
    """

    runs: DataFrame
    tensors: DataFrame
    epochs: DataFrame | None = None
    forecasts: DataFrame | None = None

    @classmethod
    def from_tables(cls, spark: SparkSession, folder: str) -> Runs:
        table_names = ("saved_runs", "saved_weights", "saved_epochs", "saved_forecasts")
        return cls(*[read_table(spark, folder, name) for name in table_names])

    @classmethod
    def of_networks(
        cls,
        networks: DataFrame,
        parameter: str,
        epochs: DataFrame | None = None,
        forecasts: DataFrame | None = None,
        shared_network: DataFrame | None = None,
    ) -> Runs:
        """Build one run per city from trained networks that have ``run_id`` and ``saved_at`` columns.

        ``epochs`` and ``forecasts`` are joined to their run on ``city``. If all cities use the weights of
        ``shared_network``, the runs reference those weights instead of copying them.
        """
        networks = networks if shared_network is None else networks.drop("weights")
        networks = materialize(
            networks.withColumns(
                {"train_samples": F.col("n_train"), "parameter": F.lit(parameter)}
            )
        )
        hyperparameter_cols = (
            "hidden_size",
            "num_layers",
            "dropout",
            "batch_size",
            "learning_rate",
            "max_epochs",
        )
        runs = networks.select(
            *CITY_RUN_KEY,
            "saved_at",
            *hyperparameter_cols,
            "train_samples",
            *_PREPROCESSING_COLUMN_TYPES,
        )

        def with_run_id(df: DataFrame | None) -> DataFrame | None:
            return (
                None
                if df is None
                else skew_aware_join(df, networks.select(*CITY_RUN_KEY), ["city"])
            )

        tensor_owners = networks
        if shared_network is not None:
            owner_run_id = F.lit(runs.agg(F.min("run_id")).first()[0]).cast("bigint")
            runs = runs.withColumn("tensors_of", owner_run_id)
            tensor_owners = shared_network.withColumn("run_id", owner_run_id)
        return cls(
            runs,
            networks_to_tensors(tensor_owners, ["run_id"]),
            with_run_id(epochs),
            with_run_id(forecasts),
        )

    def with_scalers(self, scalers: DataFrame) -> Runs:
        """Add each run's ``scaler`` from ``(run_id, feature, mean, scale)`` rows, keeping only network features."""
        scaler_map = F.expr(
            "map_from_entries(collect_set(struct(feature, struct(mean, scale)))) AS scaler"
        )
        scalers_by_run = (
            scalers.filter(F.col("feature").isin(*FEATURES))
            .groupBy("run_id")
            .agg(scaler_map)
        )
        return replace(self, runs=self.runs.join(scalers_by_run, "run_id", "left"))


def _utc_now() -> Column:
    return F.lit(datetime.now(UTC).replace(tzinfo=None).isoformat()).cast(
        "timestamp_ntz"
    )


def with_new_run_metadata(networks: DataFrame) -> DataFrame:
    """Assign each city's network a new ``run_id`` and set ``saved_at`` to the current UTC time."""
    now = _utc_now()
    return networks.withColumns(
        {"saved_at": now, "run_id": F.xxhash64("city", now).bitwiseAND(2**63 - 1)}
    )


def build_successor_runs(runs: DataFrame, current_runs: DataFrame) -> DataFrame:
    """Return the ``runs`` of the cities in ``current_runs``, timestamped to supersede them.

    ``saved_at`` is the current time or one microsecond after the current run's, whichever is later.
    """
    joined = runs.drop("saved_at").join(current_runs.select("city", "saved_at"), "city")
    return joined.withColumn(
        "saved_at", F.greatest(_utc_now(), F.expr("saved_at + INTERVAL 1 MICROSECOND"))
    )


def filter_by_runs(df: DataFrame, runs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the rows that belong to ``runs``, adding each run's ``city`` and ``extra_cols``."""
    df = df.drop(*set(runs.columns) - {"run_id"})
    return skew_aware_join(df, runs, ["run_id"]).select(
        "city", *df.columns, *extra_cols
    )


def _delete_outdated_runs(table: Table, current: DataFrame) -> None:
    outdated = materialize(
        table.read(current)
        .select(*CITY_RUN_KEY)
        .distinct()
        .join(current, list(CITY_RUN_KEY), "anti")
    )
    if not outdated.isEmpty():
        table.update(
            outdated,
            lambda existing: skew_aware_join(existing, outdated, CITY_RUN_KEY, "anti"),
            may_empty=True,
        )


def _with_validity_periods(runs: DataFrame) -> DataFrame:
    city_window = Window.partitionBy("city").orderBy("saved_at", "run_id")
    validity_cols = {
        "version": F.row_number().over(city_window),
        "service_until": F.lead("saved_at").over(city_window),
    }
    return runs.withColumns(validity_cols)


class CheckpointStore:
    """Registry tables under ``dest``. Loading a subset of cities reads only their partitions and tensors.

    ``runs`` keeps every saved run with its settings, its scaler and references into a
    :class:`~hazecast.sources.tensor_store.TensorStore`. A run is valid from ``saved_at`` (exclusive) to
    ``service_until`` (inclusive), which is its successor's ``saved_at``. The latest run is its city's checkpoint
    and the only one with ``history``, ``forecasts`` and ``metrics``. Artifacts are written before ``runs``
    references them and deleted only after ``runs`` is updated, so registering a run is atomic even if interrupted.
    """

    def __init__(self, spark: SparkSession, dest: str):
        self._spark, folder = spark, Folder(spark, dest)
        self.runs = Table(folder / "runs", _RUNS_SCHEMA)
        self.tensors = TensorStore(folder)
        self.history = Table(
            folder / "history", f"city string, {SCHEMAS['saved_epochs']}"
        )
        self.forecasts = Table(
            folder / "forecasts", f"city string, {SCHEMAS['saved_forecasts']}"
        )
        self.metrics = Table(folder / "metrics", _METRICS_SCHEMA)

    def model_save(self, incoming: Runs) -> None:
        """Register new runs, which may arrive in any order. A city's latest run replaces its entire checkpoint."""
        self._recover()
        missing_cols = {
            name: F.lit(None).cast(data_type)
            for name, data_type in _PREPROCESSING_COLUMN_TYPES.items()
            if name not in incoming.runs.columns
        }
        registry_exists = self.runs.folder.exists()
        existing_runs = self.runs.read(incoming.runs)
        existing_runs = (
            materialize(
                existing_runs.select(*CITY_RUN_KEY, "saved_at", "service_until")
            )
            if registry_exists
            else existing_runs
        )
        new_runs = materialize(
            incoming.runs.withColumns(missing_cols).join(
                existing_runs, list(CITY_RUN_KEY), "anti"
            )
        )
        if not new_runs.isEmpty():
            self._register(new_runs, existing_runs, incoming)
        if registry_exists:
            current = materialize(
                self.runs.read(incoming.runs)
                .filter(_IS_CURRENT_EXPR)
                .select(*CITY_RUN_KEY)
            )
            existing_tables = [table for table in self._parts if table.folder.exists()]
            run_concurrently(
                self._spark,
                *[
                    partial(_delete_outdated_runs, table, current)
                    for table in existing_tables
                ],
            )

    def _register(
        self, new_runs: DataFrame, existing_runs: DataFrame, incoming: Runs
    ) -> None:
        current_runs = existing_runs.filter(_IS_CURRENT_EXPR).selectExpr(
            "city", "run_id AS replaced_run_id", "saved_at AS held_at"
        )
        is_newer = "held_at IS NULL OR saved_at > held_at OR (saved_at = held_at AND run_id > replaced_run_id)"
        promoted_runs = materialize(
            get_latest_runs(new_runs)
            .join(current_runs, "city", "left")
            .filter(is_newer)
        )
        incoming_artifacts = {
            self.history: incoming.epochs,
            self.forecasts: incoming.forecasts,
        }
        artifacts = {
            table: filter_by_runs(df, promoted_runs)
            for table, df in incoming_artifacts.items()
            if df is not None
        }
        if self.forecasts in artifacts:
            artifacts[self.metrics] = error_metrics(
                artifacts[self.forecasts], CITY_RUN_KEY
            )
        tensor_refs, *_ = run_concurrently(
            self._spark,
            lambda: self.tensors.put(filter_by_runs(incoming.tensors, new_runs)),
            *[
                partial(table.extend, df, CITY_RUN_KEY, promoted_runs)
                for table, df in artifacts.items()
            ],
        )
        replacements = promoted_runs.select("run_id", "replaced_run_id")
        owner_col = "tensors_of" if "tensors_of" in new_runs.columns else "run_id"
        entries = skew_aware_join(
            new_runs, tensor_refs.toDF(owner_col, "tensors"), [owner_col], "left"
        ).join(replacements, "run_id", "left")
        self.runs.update(
            new_runs,
            lambda runs: _with_validity_periods(
                runs.unionByName(entries, allowMissingColumns=True)
            ),
        )

    @property
    def _parts(self) -> tuple[Table, ...]:
        return self.history, self.forecasts, self.metrics

    def _recover(self) -> None:
        for table in (*self._parts, self.runs):
            table.recover()

    def _scope(self, cities: Collection[str] | None) -> DataFrame | None:
        return None if cities is None else create_cities_df(self._spark, cities)

    def _chosen(self, cities: Collection[str] | None, condition: Column) -> Runs:
        self._recover()
        runs = materialize(self.runs.read(self._scope(cities)).filter(condition))
        tensors = self.tensors.get(runs.select(*CITY_RUN_KEY, F.inline("tensors")))
        return Runs(runs.drop("replaced_run_id", "tensors"), tensors)

    def in_service(self) -> DataFrame:
        """Return each city's latest run without listing its tensor, history or forecast files."""
        self._recover()
        return self.runs.read().filter(_IS_CURRENT_EXPR)

    def load(self, cities: Collection[str] | None = None) -> Runs:
        """Load complete checkpoints for evaluation, forecasting and export."""
        current = self._chosen(cities, F.expr(_IS_CURRENT_EXPR))
        scope = self._scope(cities)
        return replace(
            current,
            epochs=self.history.read(scope),
            forecasts=self.forecasts.read(scope),
        )

    def registered(
        self,
        cities: Collection[str] | None = None,
        run_id: int | None = None,
        at: datetime | None = None,
    ) -> Runs:
        """Return registered runs with their tensors, including superseded runs.

        Optionally filter by ``run_id`` or to the runs valid at the UTC time ``at``. The result is empty if
        nothing matches.
        """
        condition = F.lit(True) if run_id is None else F.col("run_id") == run_id
        if at is not None:
            at_utc = at.astimezone(UTC).replace(tzinfo=None) if at.tzinfo else at
            as_of = F.lit(at_utc.isoformat()).cast("timestamp_ntz")
            condition &= (F.col("saved_at") < as_of) & (
                F.expr(_IS_CURRENT_EXPR) | (as_of <= F.col("service_until"))
            )
        return self._chosen(cities, condition)

    def model_lookup(
        self, cities: Collection[str] | None = None, name: str | None = None
    ) -> DataFrame:
        """Return stored ``MAE``, ``RMSE`` and ``R2`` entries, optionally filtered by model or metric ``name``.

        The result is empty for an unknown city, an unknown name or a missing store.
        """
        current_runs = (
            self.runs.read(self._scope(cities))
            .filter(_IS_CURRENT_EXPR)
            .selectExpr("city", "run_id AS held")
        )
        metrics = self.metrics.read(self._scope(cities)).join(
            current_runs, "city", "left"
        )
        entries = unpivot_metrics(
            metrics.filter("held IS NULL OR held = run_id"),
            CITY_RUN_KEY,
            ("MAE", "RMSE", "R2"),
        )
        if name is not None:
            entries = entries.filter(
                (F.col("model") == name) | (F.col("metric") == name)
            )
        return entries.select("city", "model", "metric", "run_id", "value")

    def lookup_many(self, requests: DataFrame) -> DataFrame:
        """Look up a batch of ``(city, requested)`` rows, where ``requested`` is a model or metric name."""
        entries_by_name = self.model_lookup().withColumn(
            "requested", F.explode(F.array_distinct(F.array("model", "metric")))
        )
        return entries_by_name.join(requests.distinct(), ["city", "requested"], "semi")
