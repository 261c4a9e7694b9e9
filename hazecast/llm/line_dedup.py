"""Remove boilerplate lines shared by many documents, such as menus and notices, using only Spark SQL.

Lines are shuffled only as 128-bit hashes. These are range-partitioned and sorted by hash, document and position,
so a single pass comparing adjacent rows finds each line's first occurrence, both overall and per document.
The result is a run-length encoded bitmap of the lines to keep in each document, rather than the text itself.

Skewed line hashes are split by document across several partitions, and only their partial aggregates are merged.
For a document with many duplicate rows, the join is salted: its bitmap is replicated and its rows spread across tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.llm.columns import (
    ascii_lower,
    columns_except,
    unique_column_name,
    sanitize_text,
)
from hazecast.session import materialize, get_shuffle_partitions

MIN_DOCUMENTS = 10
LINES_PER_RANGE = 2_000_000
REPEATS_PER_TASK = 10_000

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_HASH = ("high", "low")
_PROBES_PER_RANGE = 32
# Maximum number of skewed lines or documents to split, which bounds the broadcast size.
# Any key beyond this limit accounts for only a tiny fraction of the rows.
_MOST_CROWDING = 100_000


def _document(id_column: str, text: str) -> Column:
    """Build the document key from the id and text hash. Wrapping them in a struct makes joins on the id null-safe."""
    return F.struct(
        F.col(id_column).alias("id"), F.xxhash64(sanitize_text(text)).alias("version")
    )


def _split_lines(text: Column | str) -> Column:
    return F.split(sanitize_text(text), "\n")


def _hash_lines(lines_column: str, min_length: int) -> Column:
    """Hash each normalized line, returning null for lines shorter than ``min_length``."""
    normalized_lines = F.transform(
        lines_column, lambda line: F.btrim(ascii_lower(line), F.lit(_WHITE_SPACE))
    )

    def hash_line(line: Column) -> Column:
        hash_halves = [F.xxhash64(F.lit(name), line).alias(name) for name in _HASH]
        return F.when(
            F.length(F.left(line, F.lit(min_length))) >= min_length,
            F.struct(*hash_halves),
        )

    return F.transform(normalized_lines, hash_line)


def _find_skewed_hashes(occurrences: DataFrame, lines_per_range: int) -> DataFrame:
    """Find hashes that fill roughly a quarter of a range partition or more. Sampling error affects only the plan."""
    sample_interval = max(lines_per_range // _PROBES_PER_RANGE, 1)
    sample = occurrences.filter(
        F.pmod(F.xxhash64("document", "position"), F.lit(sample_interval)) == 0
    )
    skewed_hashes = (
        sample.groupBy(*_HASH)
        .count()
        .filter(F.col("count") * sample_interval * 4 >= lines_per_range)
    )
    return materialize(
        skewed_hashes.orderBy(F.desc("count"), *_HASH).limit(_MOST_CROWDING)
    )


def _find_common_lines(
    occurrences: DataFrame, n_partitions: int, lines_per_range: int, min_documents: int
) -> DataFrame:
    """Return ``(document, position, is_first)`` for each occurrence of a line in at least ``min_documents`` documents."""
    skewed_hashes = F.broadcast(_find_skewed_hashes(occurrences, lines_per_range))
    split_key = F.when(F.col("count").isNotNull(), F.col("document")).alias("part")
    partitioned = occurrences.join(skewed_hashes, list(_HASH), "left").select(
        *occurrences.columns, split_key
    )
    partitioned = partitioned.repartitionByRange(n_partitions, *_HASH, "part")

    line_window = Window.partitionBy(*_HASH, "part").orderBy("document", "position")
    flagged = partitioned.withColumn(
        "previous", F.lag("document").over(line_window)
    ).selectExpr(
        "* EXCEPT (previous)",
        "previous IS NULL AS is_first",
        "NOT (previous <=> document) AS opens",
    )
    with_doc_counts = flagged.withColumn(
        "documents", F.count_if("opens").over(Window.partitionBy(*_HASH, "part"))
    )
    candidates = with_doc_counts.filter(
        f"part IS NOT NULL OR documents >= {min_documents}"
    )
    candidates = materialize(
        candidates.selectExpr(
            "* EXCEPT (part, documents)", "part IS NOT NULL AS is_cut"
        )
    )

    skewed_lines = candidates.filter("is_cut")
    location = F.struct("document", "position")
    totals = (
        skewed_lines.filter("opens")
        .groupBy(*_HASH)
        .agg(F.count("*").alias("documents"), F.min(location).alias("first"))
    )
    common_skewed = skewed_lines.join(
        F.broadcast(totals.filter(F.col("documents") >= min_documents)), list(_HASH)
    )
    common_unskewed = candidates.filter("NOT is_cut").select(
        "document", "position", "is_first"
    )
    return common_unskewed.union(
        common_skewed.select("document", "position", location == F.col("first"))
    )


def build_keep_bitmaps(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    min_documents: int = MIN_DOCUMENTS,
    min_length: int = 1,
    keep_first: bool = False,
    lines_per_range: int = LINES_PER_RANGE,
) -> DataFrame:
    """Return ``n_rows``, ``n_lines``, ``n_dropped`` and ``keep`` per ``document`` (a struct of ``id`` and text hash).

    ``keep`` is a run-length encoded bitmap: the ``(start, length)`` runs of lines to keep, indexed from 0. Texts are
    split on line feeds, and lines are compared after trimming whitespace and ASCII lowercasing. Lines of at least
    ``min_length`` characters that appear in at least ``min_documents`` documents are dropped. With ``keep_first``,
    the first occurrence in the document with the smallest id is retained.

    A null or empty text counts as one empty line. Rows with the same id and text count as one document. Null ids sort
    first, and different texts with the same id are ordered by hash. Texts are not truncated. Empty input returns an
    empty DataFrame.
    """
    doc_lines = docs.select(
        _document(id_column, text).alias("document"), _split_lines(text).alias("lines")
    )
    hashed = doc_lines.select(
        "document", _hash_lines("lines", min_length).alias("hashes")
    )
    hashed = materialize(
        hashed.groupBy("document", "hashes").agg(F.count("*").alias("n_rows"))
    )
    doc_sizes = hashed.select("document", "n_rows", F.size("hashes").alias("n_lines"))
    exploded = hashed.select(
        "document", F.posexplode("hashes").alias("position", "hash")
    )
    occurrences = exploded.filter("hash IS NOT NULL").select(
        "hash.*", "document", "position"
    )

    n_lines = doc_sizes.agg(F.sum("n_lines")).first()[0] or 0
    n_partitions = max(
        math.ceil(n_lines / lines_per_range), get_shuffle_partitions(docs.sparkSession)
    )
    dropped = _find_common_lines(
        occurrences, n_partitions, n_lines // n_partitions, min_documents
    )
    dropped = dropped.filter("NOT is_first") if keep_first else dropped
    dropped_positions = dropped.groupBy("document").agg(
        F.expr("sort_array(collect_list(position)) AS zeros")
    )

    keep_runs_expr = """zip_with(concat(array(-1), zeros), concat(zeros, array(n_lines)),
                          (last, next) -> struct(last + 1 AS start, next - last - 1 AS length))"""
    joined = doc_sizes.join(dropped_positions, "document", "left").withColumn(
        "zeros", F.expr("coalesce(zeros, array())")
    )
    return joined.selectExpr(
        "document",
        "n_rows",
        "bigint(n_lines) AS n_lines",
        "bigint(size(zeros)) AS n_dropped",
        f"filter({keep_runs_expr}, run -> run.length > 0) AS keep",
    )


def filter_lines(text: Column | str, keep_runs: Column) -> Column:
    """Return the lines of ``text`` covered by ``keep_runs``, joined with line feeds."""

    def select_lines(lines: Column) -> Column:
        return F.flatten(
            F.transform(
                keep_runs, lambda run: F.slice(lines, run["start"] + 1, run["length"])
            )
        )

    # Bind the lines to a lambda argument so the text is split once rather than once per run.
    return F.array_join(F.transform(F.array(_split_lines(text)), select_lines)[0], "\n")


def _join_bitmaps(
    docs: DataFrame,
    document_key: Column,
    bitmaps: DataFrame,
    name: str,
    repeats_per_task: int,
) -> DataFrame:
    """Left-join each row's bitmap as the struct column ``name``. Temporary join columns remain in the result."""
    join_key = unique_column_name(docs, "_document")
    salt_column = unique_column_name(docs, "_share")
    keyed_docs = docs.withColumn(join_key, document_key)
    keyed_bitmaps = bitmaps.select(
        F.col("document").alias(join_key), F.struct("*").alias(name)
    )
    hot_keys = bitmaps.filter(F.col("n_rows") > repeats_per_task).select(
        F.col("document").alias(join_key), "n_rows"
    )
    if hot_keys.isEmpty():
        return keyed_docs.join(keyed_bitmaps, join_key, "left")

    hot_key_n_salts = F.least(
        F.ceil(F.col("n_rows") / repeats_per_task),
        F.lit(4 * get_shuffle_partitions(docs.sparkSession)),
    )
    hot_keys = (
        hot_keys.orderBy(F.desc("n_rows"), join_key)
        .limit(_MOST_CROWDING)
        .select(join_key, hot_key_n_salts.alias(salt_column))
    )
    hot_keys = F.broadcast(materialize(hot_keys))
    n_salts = F.coalesce(salt_column, F.lit(1))
    # Salt by input partition id: it is all that distinguishes duplicate rows, and it is stable across task retries.
    keyed_docs = keyed_docs.join(hot_keys, join_key, "left").withColumn(
        salt_column, F.spark_partition_id() % n_salts
    )
    keyed_bitmaps = keyed_bitmaps.join(hot_keys, join_key, "left").withColumn(
        salt_column, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return keyed_docs.join(keyed_bitmaps, [join_key, salt_column], "left")


def apply_bitmaps(
    docs: DataFrame,
    bitmaps: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    repeats_per_task: int = REPEATS_PER_TASK,
) -> DataFrame:
    """Filter each row's ``text`` by its bitmap and add ``n_lines`` and ``n_dropped``, replacing columns with those names.

    A text becomes empty if all its lines are dropped, and is unchanged (even if null) if none are. A text modified
    since the bitmaps were built is also left unchanged, with null counts. ``repeats_per_task`` affects only the
    query plan.
    """
    bitmap_column = unique_column_name(docs, "_bitmap")
    joined = _join_bitmaps(
        docs,
        _document(id_column, text),
        materialize(bitmaps),
        bitmap_column,
        repeats_per_task,
    )
    bitmap = F.col(bitmap_column)
    filtered_text = F.when(
        bitmap["n_dropped"] > 0, filter_lines(text, bitmap["keep"])
    ).otherwise(F.col(text))
    count_columns = {
        field: bitmap[field].alias(field) for field in ("n_lines", "n_dropped")
    }
    return joined.withColumn(text, filtered_text).select(
        *columns_except(docs, count_columns), *count_columns.values()
    )


def drop_common_lines(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text", **settings
) -> DataFrame:
    """Remove common lines by running :func:`build_keep_bitmaps` with ``settings``, then :func:`apply_bitmaps`."""
    return apply_bitmaps(
        docs, build_keep_bitmaps(docs, id_column, text, **settings), id_column, text
    )
