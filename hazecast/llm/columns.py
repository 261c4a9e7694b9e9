"""Helpers for text columns and for adding columns to a DataFrame without name collisions."""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def columns_except(df: DataFrame, names: Iterable[str] = ()) -> list[Column]:
    """Return the columns of ``df`` not in ``names``, quoted so that dots are not parsed as field access."""
    excluded = {name.lower() for name in names}
    return [
        F.col("`" + name.replace("`", "``") + "`")
        for name in df.columns
        if name.lower() not in excluded
    ]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column.

    The struct passes through a generator expression, so Spark evaluates it only once regardless of how
    its fields are later filtered and selected.
    """
    field_names = df.select(struct_col).schema[0].dataType.names
    return df.select(*columns_except(df, field_names), F.inline(F.array(struct_col)))


def content_hash(df: DataFrame) -> Column:
    """Hash each row's content for use as a deterministic tie-breaker, so retried tasks keep the same row order.

    Map and variant columns are excluded because Spark cannot hash them.
    """
    unhashable = [
        name for name, dtype in df.dtypes if "map<" in dtype or "variant" in dtype
    ]
    return F.xxhash64(*columns_except(df, unhashable))
