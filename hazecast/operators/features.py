"""Chronological train/validation/test splits, feature engineering and scaling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.functions.numbers import denormalize, log_transform
from hazecast.functions.times import cyclical_features
from hazecast.operators.skew import skew_aware_join
from hazecast.settings import CITY, DEFAULT_DATASET, DatasetSettings, Keys

SPLITS = ("train", "val", "test")
# The network's input features, in order. The first is also the prediction target.
FEATURES = ("log_value", "month_sin", "month_cos", "day_of_week_sin", "day_of_week_cos")
SCALER_TYPE = "map<string, struct<mean: double, scale: double>>"

# A feature whose training standard deviation is below this is centred but not scaled.
_CONSTANT_FEATURE_THRESHOLD = 1e-12


def with_split_points(
    df: DataFrame, settings: DatasetSettings = DEFAULT_DATASET
) -> DataFrame:
    """Add ``val_start`` and ``test_start``, the split boundaries for a series of ``n_rows``.

    The arithmetic is binary floating point, not decimal: 720 * 0.7 is just under 504 and floors to 503.
    """
    return df.selectExpr(
        "*",
        f"floor(n_rows * {float(settings.train_ratio)!r}D) AS val_start",
        f"floor(n_rows * {float(settings.train_ratio + settings.val_ratio)!r}D) AS test_start",
    )


def chronological_split(
    series: DataFrame, settings: DatasetSettings = DEFAULT_DATASET
) -> DataFrame:
    """Add ``split`` and ``split_idx``, the row's position within its split, without a shuffle."""
    return with_split_points(series, settings).selectExpr(
        "*",
        "CASE WHEN idx < val_start THEN 'train' WHEN idx < test_start THEN 'val' ELSE 'test' END AS split",
        "idx - CASE WHEN idx < val_start THEN 0 WHEN idx < test_start THEN val_start ELSE test_start END AS split_idx",
    )


def series_features(series: DataFrame) -> DataFrame:
    """Add the five :data:`FEATURES`, unscaled."""
    return series.withColumns(
        {"log_value": log_transform(F.col("value")), **cyclical_features(F.col("ts"))}
    )


def fit_scaler(
    df: DataFrame, keys: Keys = CITY, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Fit a scaler per series: the training row count ``n`` and ``scaler``, a map of feature to mean and scale.

    The scale is the population standard deviation, which MLlib's scaler does not support. Features that
    are null throughout a series' training split are omitted.
    """

    def build_map_entry(name: str) -> str:
        # Averaging a constant introduces rounding error, which an adaptive optimizer would amplify.
        mean_expr = f"IF(min({name}) = max({name}), min({name}), avg({name}))"
        scale_expr = f"IF(stddev_pop({name}) < {_CONSTANT_FEATURE_THRESHOLD}, 1D, stddev_pop({name}))"
        return f"'{name}', named_struct('mean', {mean_expr}, 'scale', {scale_expr})"

    scaler_expr = f"map_filter(map({', '.join(map(build_map_entry, features))}), (name, fit) -> fit.mean IS NOT NULL) AS scaler"
    return (
        df.filter("split = 'train'")
        .groupBy(*keys)
        .agg(F.expr("count(*) AS n"), F.expr(scaler_expr))
    )


def explode_scaler(scaler: DataFrame, keys: Keys = CITY) -> DataFrame:
    """Return the scaler in long format: ``(keys, feature, n, mean, scale)``."""
    entries = scaler.select(*keys, "n", F.explode("scaler").alias("feature", "fit"))
    return entries.select(*keys, "feature", "n", "fit.mean", "fit.scale")


def apply_scaler(
    df: DataFrame,
    scaler: DataFrame,
    keys: Keys = CITY,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Standardize the features. Series without a scaler are dropped."""
    scaled_exprs = {
        name: f"({name} - scaler['{name}'].mean) / scaler['{name}'].scale AS {name}"
        for name in features
    }
    return skew_aware_join(df, scaler, keys).selectExpr(
        *[scaled_exprs.get(name, name) for name in df.columns]
    )


def to_original_units(
    df: DataFrame, scaler: DataFrame, keys: Keys = CITY, **columns: str
) -> DataFrame:
    """Convert scaled log values to original units, adding one column per ``output_col="input_col"`` argument."""
    target_stats = F.col("scaler")[FEATURES[0]]
    denormalized_cols = [
        denormalize(F.col(src), target_stats["mean"], target_stats["scale"]).alias(dst)
        for dst, src in columns.items()
    ]
    return skew_aware_join(df, scaler, keys).select(*df.columns, *denormalized_cols)


def assemble_features(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Assemble each series' available features, in order, into the array column ``features``."""
    # Only covariates can be null, so skip array_compact without them: it disables whole-stage codegen.
    feature_array = F.array(*features)
    return df.withColumn(
        "features",
        (
            feature_array
            if set(features) <= set(FEATURES)
            else F.array_compact(feature_array)
        ),
    )
