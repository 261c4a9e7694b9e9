"""Command-line interface. Run ``python -m hazecast <job> --help`` for usage."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hazecast.folders import Folder
from hazecast.operators.cleaning import filter_cities
from hazecast.operators.dataset import Dataset
from hazecast.operators.metrics import comparison_table
from hazecast.operators.profiles import split_summary
from hazecast.plans import (
    baseline_run,
    download,
    full_run,
    ingest,
    preparation,
    reports,
    serving,
    training,
)
from hazecast.plans.checkpoints import CheckpointStore
from hazecast.plans.forecast_run import ForecastRun
from hazecast.plans.saved_networks import evaluate_model
from hazecast.plans.series_store import SeriesStore
from hazecast.queries.index import all_queries
from hazecast.session import build_session, remove_scratch
from hazecast.settings import FIRST_YEAR, LAST_YEAR, DatasetSettings, TrainingSettings
from hazecast.sources.archive import FolderArchive, StoreArchive
from hazecast.sources.file_tree import FileTree
from hazecast.sources.object_store import FileSystemStore
from hazecast.sources.tables import SCHEMAS
from hazecast.streaming import readings as live
from hazecast.streaming.runner import read_stream
from hazecast.streaming.training import (
    read_epoch_stream,
    keep_training_progress,
    training_progress_table,
)

Job = Callable[[SparkSession, Namespace], DataFrame]

_VIEWS = {
    "city-means": (live.city_means_table, live.keep_city_means),
    "history-gate": (live.history_gate_table, live.keep_history_gate),
    "next-baselines": (live.next_baselines_table, live.keep_next_baselines),
}


def _get_scalar_defaults(settings_cls: type) -> dict[str, object]:
    return {
        field.name: field.default
        for field in fields(settings_cls)
        if isinstance(field.default, (int, float, str))
    }


def _add_settings_options(parser: ArgumentParser, settings_cls: type) -> None:
    for name, default in _get_scalar_defaults(settings_cls).items():
        kwargs = (
            {"action": BooleanOptionalAction}
            if isinstance(default, bool)
            else {"type": type(default)}
        )
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            default=default,
            help="default: %(default)s",
            **kwargs,
        )


def _add_archive_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--archive", required=True, help="folder or bucket that holds records/csv.gz"
    )
    parser.add_argument(
        "--anonymous",
        action="store_true",
        help="read an s3:// archive without credentials",
    )
    parser.add_argument(
        "--catalog",
        required=True,
        help="Parquet table or .csv file of city and sensor_id",
    )
    parser.add_argument("--first-year", type=int, default=FIRST_YEAR)
    parser.add_argument("--last-year", type=int, default=LAST_YEAR)


def _add_root_option(parser: ArgumentParser) -> None:
    parser.add_argument("--root", required=True, help="the landing tree")


def _add_readings_option(parser: ArgumentParser) -> None:
    parser.add_argument("--readings", required=True, help="Parquet table of readings")


def _add_checkpoints_option(parser: ArgumentParser) -> None:
    parser.add_argument("--checkpoints", required=True, help="the checkpoint store")


def _add_dest_option(parser: ArgumentParser) -> None:
    parser.add_argument("--dest", required=True, help="folder for the job's outputs")


def _add_format_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--format",
        default="parquet",
        choices=["parquet", "orc", "json", "csv"],
        help="of the reports",
    )


def _add_delivery_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--delivery",
        required=True,
        help="a name for these readings; merging it again replaces them",
    )


def _add_pass_number_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--number",
        type=int,
        required=True,
        help="of this pass; recorded with its forecasts",
    )


def _add_packed_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--packed",
        action="store_true",
        help="store samples in chunks, without their overlap",
    )


def _add_name_option(parser: ArgumentParser) -> None:
    parser.add_argument("--name", help="a model or a metric; default: all entries")


def _add_retry_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--only-failed",
        action="store_true",
        help="repeat just the sensor-years logged as failed",
    )


def _add_run_options(parser: ArgumentParser) -> None:
    parser.add_argument("--run-id", type=int, help="default: all runs")
    parser.add_argument(
        "--at",
        type=datetime.fromisoformat,
        help="a UTC time, for the runs that were serving it",
    )


def _add_interval_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--every", help='such as "5 minutes"; default: catch up once and stop'
    )


def _add_follow_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--training",
        required=True,
        help="the --dest of a training, which may still be running",
    )
    parser.add_argument(
        "--patience",
        type=int,
        default=TrainingSettings.patience,
        help="of that training",
    )


def _add_watch_options(parser: ArgumentParser) -> None:
    parser.add_argument("view", choices=_VIEWS)
    parser.add_argument(
        "--inbox",
        required=True,
        help="folder in which Parquet files of readings appear",
    )


def _add_query_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "query", choices=all_queries(), metavar="query", help="one of: %(choices)s"
    )
    parser.add_argument("--tables", required=True, help="folder of the input tables")
    parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )


def _add_dataset_options(parser: ArgumentParser) -> None:
    _add_settings_options(parser, DatasetSettings)


def _add_training_options(parser: ArgumentParser) -> None:
    _add_settings_options(parser, TrainingSettings)
    parser.add_argument(
        "--city-batch-size",
        nargs=2,
        action="append",
        default=[],
        metavar=("CITY", "SIZE"),
    )


def _build_dataset_settings(args: Namespace) -> DatasetSettings:
    return DatasetSettings(
        **{name: getattr(args, name) for name in _get_scalar_defaults(DatasetSettings)}
    )


def _build_training_settings(args: Namespace) -> TrainingSettings:
    scalar_args = {
        name: getattr(args, name) for name in _get_scalar_defaults(TrainingSettings)
    }
    return TrainingSettings(
        **scalar_args,
        city_batch_sizes={city: int(size) for city, size in args.city_batch_size},
    )


def _load_dataset(spark: SparkSession, args: Namespace) -> Dataset:
    readings = spark.read.schema(
        "city string, datetime string, parameter string, value double"
    ).parquet(args.readings)
    return Dataset(readings, settings=_build_dataset_settings(args)).for_cities(
        args.cities
    )


def _get_archive_args(spark: SparkSession, args: Namespace) -> tuple:
    """Return the leading positional arguments shared by all jobs that read the archive."""
    reader = spark.read.schema(SCHEMAS["city_sensors"])
    if args.catalog.endswith(".csv"):
        catalog = reader.csv(
            args.catalog, header=True, enforceSchema=False, mode="FAILFAST"
        )
    else:
        catalog = reader.parquet(args.catalog)
    if args.anonymous:
        archive = StoreArchive(FileSystemStore.public_bucket(args.archive))
    else:
        archive = FolderArchive(FileTree(spark, args.archive))
    return archive, catalog, args.dest, args.cities, args.first_year, args.last_year


def _download(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy the listed sensors' archive files into <dest>/landing, or resume doing so."""
    download.download(*_get_archive_args(spark, args), args.only_failed)
    return (
        download.download_report(Folder(spark, args.dest))
        .read()
        .groupBy("status")
        .count()
    )


def _load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the listed sensors' archive files straight into <dest>/readings."""
    return (
        ingest.ingest_archive(*_get_archive_args(spark, args))
        .files.read()
        .groupBy("status")
        .count()
    )


def _consolidate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge new and changed files from a landing directory into <dest>/readings."""
    files = ingest.landed_files(FileTree(spark, args.root), args.cities)
    return (
        ingest.ReadingsStore(spark, args.dest)
        .merge(files)
        .files.groupBy("status")
        .count()
    )


def _baselines(spark: SparkSession, args: Namespace) -> DataFrame:
    """Download and consolidate readings, then compare the baselines, as one resumable job."""
    metrics = baseline_run.run_baseline_pipeline(
        *_get_archive_args(spark, args), _build_dataset_settings(args)
    )
    return comparison_table(metrics.read()).orderBy("city", "model_order")


def _prepare(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store each city's split series, scaler and samples."""
    dataset = _load_dataset(spark, args)
    tables = preparation.prepare_dataset(
        dataset.readings, args.dest, settings=dataset.settings, packed=args.packed
    )
    return split_summary(tables["series"].read()).orderBy("city", "first_ts")


def _refresh_series(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge a delivery of readings into the stored series."""
    dataset = _load_dataset(spark, args)
    return SeriesStore(spark, args.dest, dataset.settings).merge(
        dataset.readings, args.delivery
    )


def _train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train one network per city, or resume doing so."""
    models = training.lstm_train(
        _load_dataset(spark, args), args.dest, _build_training_settings(args)
    ).models
    return models.selectExpr(
        "city", "n_train", "best_epoch", "val_loss[best_epoch - 1] AS val_loss"
    )


def _compare(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train one network per city and compare it with the four baselines."""
    comparison = training.compare_models(
        _load_dataset(spark, args), args.dest, _build_training_settings(args)
    )
    return comparison_table(comparison.metrics).orderBy("city", "model_order")


def _run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the full pipeline, from a landing directory to reports, summaries and checkpoints."""
    settings = (
        _build_training_settings(args),
        _build_dataset_settings(args),
        args.format,
    )
    summary = full_run.train_report_and_save(
        spark, args.root, args.dest, args.cities, *settings
    ).summary
    return summary.read().select(
        "city",
        "mae",
        "rmse",
        "r2",
        "mae_gain_pct",
        "beats_persistence",
        "best_mae_model",
    )


def _evaluate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score each city's checkpoint on the test period of the readings."""
    checkpoints = CheckpointStore(spark, args.checkpoints).load(args.cities)
    return evaluate_model(
        _load_dataset(spark, args), checkpoints.runs, checkpoints.tensors, args.dest
    )["metrics"].read()


def _forecast(spark: SparkSession, args: Namespace) -> DataFrame:
    """Forecast each city's next value with its checkpoint."""
    store = CheckpointStore(spark, args.checkpoints)
    return serving.forecast_from_checkpoints(
        _load_dataset(spark, args), store, args.dest, args.cities
    )


def _monitor(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show each run's errors and drift on the readings from its serving period."""
    checkpoints = CheckpointStore(spark, args.checkpoints).registered(args.cities)
    return serving.backfill_forecasts(
        _load_dataset(spark, args), checkpoints, args.dest
    )


def _list_runs(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the registered runs, including superseded ones, with their serving periods."""
    store = CheckpointStore(spark, args.checkpoints)
    selected_runs = store.registered(args.cities, args.run_id, args.at)
    return serving.describe_runs(
        store, selected_runs, _build_dataset_settings(args)
    ).orderBy("city", "version")


def _explain(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report the importance of each feature and lag for each checkpoint."""
    store = CheckpointStore(spark, args.checkpoints)
    report = serving.report_input_importance(
        _load_dataset(spark, args), store, args.dest, args.cities
    )
    return report.orderBy("city", report["mae_increase"].desc())


def _follow(spark: SparkSession, args: Namespace) -> DataFrame:
    """Maintain a live table of each model's progress in a training run."""
    table = training_progress_table(spark, args.dest)
    epochs = read_epoch_stream(spark, args.training)
    keep_training_progress(
        epochs, table, patience=args.patience, every=args.every
    ).awaitTermination()
    return filter_cities(table.read(), args.cities)


def _promote(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fine-tune the checkpoints, and replace those whose validation error falls. Use a new --dest each time."""
    return serving.promote_retrained(
        _load_dataset(spark, args), CheckpointStore(spark, args.checkpoints), args.dest
    )


def _refresh_forecasts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fetch new files, update the series, forecast from the checkpoints, and add actuals to earlier forecasts."""
    archive, catalog, dest, *filter_args = _get_archive_args(spark, args)
    run = ForecastRun(spark, dest, args.checkpoints, _build_dataset_settings(args))
    run.from_archive(archive, catalog, args.number, *filter_args)
    return filter_cities(run.forecasts.read(), args.cities)


def _export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the report tables of each city's checkpoint."""
    checkpoints = CheckpointStore(spark, args.checkpoints).load(args.cities)
    return reports.write_reports(checkpoints, args.dest, args.cities, args.format)[
        "comparison_table"
    ].read()


def _lookup(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show stored metrics by city, and by model or metric name."""
    return CheckpointStore(spark, args.checkpoints).model_lookup(args.cities, args.name)


def _watch(spark: SparkSession, args: Namespace) -> DataFrame:
    """Maintain a live view of the readings that arrive in an inbox folder."""
    make_table, start_query = _VIEWS[args.view]
    table = make_table(spark, args.dest)
    readings_stream = filter_cities(
        read_stream(spark, args.inbox, "readings"), args.cities
    )
    start_query(readings_stream, table, every=args.every).awaitTermination()
    return table.read().drop(*live.STATE_COLUMNS)


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query on a folder of input tables. Training settings apply to queries that train."""
    query = all_queries()[args.query]
    optional_kwargs = {
        "settings": _build_training_settings(args),
        "cities": args.cities,
    }
    kwargs = {
        name: value
        for name, value in optional_kwargs.items()
        if name in inspect.signature(query).parameters
    }
    result = filter_cities(query(spark, args.tables, **kwargs), args.cities)
    if args.output:
        result.write.parquet(args.output)
        return spark.read.parquet(args.output)
    return result


_READINGS_JOB_OPTIONS = (_add_readings_option, _add_dest_option, _add_dataset_options)
_JOBS: dict[str, tuple[Job, tuple[Callable[[ArgumentParser], None], ...]]] = {
    "download": (
        _download,
        (_add_archive_options, _add_dest_option, _add_retry_option),
    ),
    "load": (_load, (_add_archive_options, _add_dest_option)),
    "consolidate": (_consolidate, (_add_root_option, _add_dest_option)),
    "baselines": (
        _baselines,
        (_add_archive_options, _add_dest_option, _add_dataset_options),
    ),
    "prepare": (_prepare, (*_READINGS_JOB_OPTIONS, _add_packed_option)),
    "refresh-series": (_refresh_series, (*_READINGS_JOB_OPTIONS, _add_delivery_option)),
    "train": (_train, (*_READINGS_JOB_OPTIONS, _add_training_options)),
    "compare": (_compare, (*_READINGS_JOB_OPTIONS, _add_training_options)),
    "run": (
        _run,
        (
            _add_root_option,
            _add_dest_option,
            _add_format_option,
            _add_dataset_options,
            _add_training_options,
        ),
    ),
    "evaluate": (_evaluate, (_add_checkpoints_option, *_READINGS_JOB_OPTIONS)),
    "forecast": (_forecast, (_add_checkpoints_option, *_READINGS_JOB_OPTIONS)),
    "monitor": (_monitor, (_add_checkpoints_option, *_READINGS_JOB_OPTIONS)),
    "explain": (_explain, (_add_checkpoints_option, *_READINGS_JOB_OPTIONS)),
    "runs": (
        _list_runs,
        (_add_checkpoints_option, _add_run_options, _add_dataset_options),
    ),
    "promote": (_promote, (_add_checkpoints_option, *_READINGS_JOB_OPTIONS)),
    "refresh-forecasts": (
        _refresh_forecasts,
        (
            _add_archive_options,
            _add_checkpoints_option,
            _add_dest_option,
            _add_pass_number_option,
            _add_dataset_options,
        ),
    ),
    "export": (
        _export,
        (_add_checkpoints_option, _add_dest_option, _add_format_option),
    ),
    "lookup": (_lookup, (_add_checkpoints_option, _add_name_option)),
    "watch": (_watch, (_add_watch_options, _add_interval_option, _add_dest_option)),
    "follow": (_follow, (_add_follow_options, _add_interval_option, _add_dest_option)),
    "query": (_query, (_add_query_options, _add_training_options)),
}


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    parser = ArgumentParser(
        prog="hazecast",
        description="Prepare, forecast and evaluate air-sensor series with Spark.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, (job, option_sets) in _JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for add_options in option_sets:
            add_options(subparser)
        subparser.add_argument(
            "--cities", nargs="+", metavar="CITY", help="default: all"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=40,
            metavar="ROWS",
            help="rows of the outcome to print",
        )
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    spark = build_session()
    try:
        args.job(spark, args).show(args.show, truncate=False)
    finally:
        remove_scratch(spark)
