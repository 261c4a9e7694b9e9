"""Rule-based URL filtering, with a fallback to the likelihood ratio of two character-level language models.

One variable-order Markov model is fitted on accepted URLs and one on rejected URLs, with
Witten-Bell smoothing. A URL's log-likelihood difference per character is calibrated into the
probability that it would be rejected. Characters are the UTF-8 bytes of the URL with A-Z lowercased.

Spark counts every n-gram of every labelled URL. Models with up to a few million counts are broadcast, so scoring
needs no shuffle. Larger models stay in a DataFrame that is joined to the URLs' n-grams, with the same results.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazecast.llm.batches import (
    to_utf8_bytes,
    expand_ranges,
    broadcast_model,
    iter_slices,
    make_text_udf,
)
from hazecast.llm.columns import unique_column_name, sanitize_text, expand_struct
from hazecast.llm.logistic import minimize_logistic_loss, sigmoid
from hazecast.operators.skew import skew_aware_join
from hazecast.session import materialize, parallelism, get_materialized_bytes

ALLOW, BLOCK = "allow", "block"
# Suggested ``sample_bytes`` for a quick trial run. Sampling is off unless the caller passes a value.
SAMPLE_BYTES = 2_000_000
# Maximum number of n-gram counts to broadcast. Affects only the query plan, not the results.
BROADCAST_COUNTS = 3_000_000

# Start padding and end-of-URL markers. Neither byte occurs in valid UTF-8.
_START, _END = b"\xfe", b"\xff"
# An n-gram is packed into a long after a leading 1 bit, which leaves room for six bytes of context.
_LONGEST_CONTEXT = 6
_CALIBRATION_FOLDS = 3
# Minimum number of bytes that a URL counts against the sample budget.
_LEAST_BYTES = 16
# Each stored byte of URL data expands to tens of n-grams.
_STORED_BYTES_PER_TASK = 512 * 1024
_SLICE_BYTES = 256 * 1024
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_UNIFORM = 1 / 256

# Takes (df, URL column, output column) and returns df with each URL's log-likelihood ratio in the output column.
LogRatio = Callable[[DataFrame, str, str], DataFrame]


@dataclass(frozen=True)
class Rule:
    """Allows or blocks URLs on ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule's verdict is {ALLOW} or {BLOCK}")

    @property
    def name(self) -> str:
        return self.host + self.path


def match_url_rule(url: str, rules: Sequence[Rule]) -> Column:
    """Return a ``(host, path, rule, verdict)`` struct; the last two fields are null if no rule matches.

    The host follows the first ``://`` and has A-Z lowercased. Without ``://``, host and path are empty.
    The longest matching rule takes precedence, with ties broken by order in ``rules``.
    """
    host, path = (
        F.regexp_extract(sanitize_text(url), _HOST_AND_PATH, group) for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    no_match = F.lit(None).cast("struct<rule: string, verdict: string>")

    def apply_rules(url_parts: Column) -> Column:
        dotted_host = F.concat(F.lit("."), url_parts["host"])
        matches = [
            F.when(
                dotted_host.endswith(f".{rule.host}")
                & url_parts["path"].startswith(rule.path),
                F.struct(
                    F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
                ),
            )
            for rule in sorted(rules, key=lambda rule: -len(rule.name))
        ]
        longest_match = F.coalesce(*matches, no_match)
        return url_parts.withField("rule", longest_match["rule"]).withField(
            "verdict", longest_match["verdict"]
        )

    # Pass the URL parts as a lambda argument so that the URL is parsed once rather than once per rule.
    return F.transform(
        F.array(F.struct(host.alias("host"), path.alias("path"))), apply_rules
    )[0]


def _extract_ngrams(
    urls: pa.Array, longest_context: int
) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """Return each predicted character's URL index, and the n-grams ending there for each context length from 0."""
    padded = [
        _START * longest_context + url.lower() + _END for url in to_utf8_bytes(urls)
    ]
    data = np.frombuffer(b"".join(padded), np.uint8)
    ends = np.cumsum([len(url) for url in padded])
    url_idx, positions = expand_ranges(np.r_[0, ends[:-1]] + longest_context, ends)

    def iter_ngrams() -> Iterator[np.ndarray]:
        packed = np.zeros(len(positions), np.int64)
        for offset in range(longest_context + 1):
            packed |= data[positions - offset].astype(np.int64) << 8 * offset
            yield packed | 1 << 8 * (offset + 1)

    return url_idx, iter_ngrams()


def _lookup_values(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: float
) -> np.ndarray:
    if not len(keys):
        return np.full(len(query_keys), default)
    # Search in ascending order for CPU cache locality.
    unique_keys, inverse = np.unique(query_keys, return_inverse=True)
    positions = np.searchsorted(keys, unique_keys).clip(max=len(keys) - 1)
    return np.where(keys[positions] == unique_keys, values[positions], default)[inverse]


@dataclass(frozen=True)
class MarkovModel:
    """Interpolated n-gram model: P(char | context) = n-gram share + context escape * P(char | shorter context)."""

    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray

    @classmethod
    def of(cls, counts: pa.Table) -> MarkovModel:
        """Build a model from ``(gram, n)`` rows, summing the counts of duplicate n-grams."""
        ngrams, ngram_idx = np.unique(counts["gram"].to_numpy(), return_inverse=True)
        contexts, context_idx = np.unique(ngrams >> 8, return_inverse=True)
        ngram_counts = np.bincount(ngram_idx, counts["n"].to_numpy())
        shares = ngram_counts / np.bincount(context_idx, ngram_counts + 1)[context_idx]
        return cls(ngrams, shares, contexts, 1 - np.bincount(context_idx, shares))

    def mean_log_likelihood(self, urls: pa.Array, longest_context: int) -> np.ndarray:
        url_idx, ngrams_by_order = _extract_ngrams(urls, longest_context)
        probs = np.full(len(url_idx), _UNIFORM)
        for ngrams in ngrams_by_order:
            escape = _lookup_values(self.contexts, self.escapes, ngrams >> 8, 1.0)
            probs = (
                _lookup_values(self.grams, self.shares, ngrams, 0.0) + escape * probs
            )
        return np.bincount(url_idx, np.log(probs)) / np.bincount(url_idx)


def _deduplicate_urls(examples: DataFrame) -> DataFrame:
    """Deduplicate URLs within each class, adding their count (``copies``) and cross-validation ``fold``."""
    labelled_df = examples.select(
        sanitize_text("url").alias("url"), "rejected"
    ).dropna()
    distinct_df = labelled_df.groupBy("url", "rejected").agg(
        F.count("*").alias("copies")
    )
    fold = F.pmod(F.xxhash64("url"), F.lit(_CALIBRATION_FOLDS)).cast("tinyint")
    return materialize(distinct_df.withColumn("fold", fold))


def _sample_urls(examples: DataFrame, sample_bytes: int) -> DataFrame:
    """Sample the rows of :func:`_deduplicate_urls` in hash order, up to ``sample_bytes`` per class."""
    size = F.greatest(F.octet_length("url") + 1, F.lit(_LEAST_BYTES))
    order = [F.xxhash64("url"), "url"]
    distinct_df = _deduplicate_urls(examples).filter(size <= sample_bytes)
    class_dfs = (
        distinct_df.filter(F.col("rejected") == label) for label in (False, True)
    )
    top_df = reduce(
        DataFrame.union,
        (df.orderBy(*order).limit(sample_bytes // _LEAST_BYTES) for df in class_dfs),
    )
    cumulative_df = top_df.withColumn(
        "bytes", F.sum(size).over(Window.partitionBy("rejected").orderBy(*order))
    )
    return materialize(
        cumulative_df.filter(F.col("bytes") <= sample_bytes).drop("bytes")
    )


def _spread(df: DataFrame) -> DataFrame:
    return df.repartition(
        parallelism(
            df.sparkSession, get_materialized_bytes(df) / _STORED_BYTES_PER_TASK
        ),
        "url",
    )


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        start = 0
        for urls in iter_slices(batch["url"], _SLICE_BYTES):
            yield batch.slice(start, len(urls))
            start += len(urls)


def _count_ngrams(urls_df: DataFrame, longest_context: int) -> DataFrame:
    """Return ``(rejected, fold, gram, n)`` counts for the output of :func:`_deduplicate_urls`, in a single pass."""
    if not 0 <= longest_context <= _LONGEST_CONTEXT:
        raise ValueError(f"longest_context must be between 0 and {_LONGEST_CONTEXT}")

    def count_group(group: pa.RecordBatch) -> pa.RecordBatch:
        url_idx, by_order = _extract_ngrams(group["url"], longest_context)
        copies = group["copies"].to_numpy()[url_idx]
        uniques = (np.unique(x, return_inverse=True) for x in by_order)
        ngrams, counts = map(
            np.concatenate,
            zip(*[(ngrams, np.bincount(idx, copies)) for ngrams, idx in uniques]),
        )
        keys = {
            name: pa.repeat(group[name][0], len(ngrams))
            for name in ("rejected", "fold")
        }
        return pa.record_batch({**keys, "gram": ngrams, "n": counts})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            group_ids = 2 * batch["fold"].to_numpy() + np.asarray(batch["rejected"])
            yield from (
                count_group(batch.filter(group_ids == group_id))
                for group_id in np.unique(group_ids)
            )

    partial_counts = _spread(urls_df).mapInArrow(
        count_partition, "rejected boolean, fold tinyint, gram bigint, n double"
    )
    return materialize(
        partial_counts.groupBy("rejected", "fold", "gram").agg(F.sum("n").alias("n"))
    )


def _compute_ngram_log_ratios(
    ngrams_df: DataFrame, counts: DataFrame, longest_context: int
) -> DataFrame:
    """Return ``(gram, ratio)`` for distinct full-length n-grams, evaluating :class:`MarkovModel` with joins.

    At most 256 n-grams share a context or a lower-order n-gram, so there are no hot keys.
    """

    def suffix_sql(length: int) -> str:
        return f"(gram & {(1 << 8 * length) - 1}L) | {1 << 8 * length}L"

    labels = {"rejected": "rejected", "accepted": "NOT rejected"}
    lengths = range(1, longest_context + 2)
    query_df = ngrams_df.selectExpr(
        f"explode(array({', '.join(map(suffix_sql, lengths))})) AS gram",
        "true AS wanted",
    )
    sums = [
        F.expr(f"sum(IF({predicate}, n, 0)) AS {label}")
        for label, predicate in labels.items()
    ]
    combined_df = counts.unionByName(query_df, allowMissingColumns=True)
    totals_df = combined_df.groupBy("gram").agg(F.max("wanted").alias("wanted"), *sums)
    context_window = Window.partitionBy(F.shiftright("gram", 8))

    def smoothing_terms(label: str) -> Column:
        n_types = F.count_if(F.col(label) > 0).over(context_window)
        total = F.sum(label).over(context_window)
        denom = F.greatest(total + n_types, F.lit(1))
        return F.struct(
            (F.col(label) / denom).alias("share"),
            (F.greatest(n_types, F.lit(1)) / denom).alias("escape"),
        )

    terms_df = materialize(
        totals_df.withColumns(
            {label: smoothing_terms(label) for label in labels}
        ).filter("wanted")
    )
    probs_df = ngrams_df.sparkSession.range(1, 2).select(
        F.col("id").alias("gram"), *[F.lit(_UNIFORM) for _ in labels]
    )
    for length in lengths:
        order_df = terms_df.filter(F.shiftright("gram", 8 * length) == 1).withColumn(
            "shorter", F.expr(suffix_sql(length - 1))
        )
        probs_df = order_df.join(
            probs_df.toDF("shorter", *[f"below_{label}" for label in labels]), "shorter"
        ).selectExpr(
            "gram",
            *[
                f"{label}.share + {label}.escape * below_{label} AS as_{label}"
                for label in labels
            ],
        )
    return probs_df.selectExpr("gram", "ln(as_rejected) - ln(as_accepted) AS ratio")


def _build_join_log_ratio(counts: DataFrame, longest_context: int) -> LogRatio:
    def extract_longest_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            url_idx, (*_, ngrams) = _extract_ngrams(batch["url"], longest_context)
            yield pa.record_batch({"id": batch["id"].take(url_idx), "gram": ngrams})

    def with_log_ratio(df: DataFrame, url: str, output_col: str) -> DataFrame:
        urls_df = df.select(sanitize_text(url).alias("url")).distinct()
        urls_df = materialize(urls_df.withColumn("id", F.monotonically_increasing_id()))
        ngrams_df = _spread(urls_df).mapInArrow(
            extract_longest_ngrams, "id bigint, gram bigint"
        )
        scored_df = skew_aware_join(
            ngrams_df,
            _compute_ngram_log_ratios(
                ngrams_df.select("gram").distinct(), counts, longest_context
            ),
            ["gram"],
        )
        ratios_df = scored_df.groupBy("id").agg(F.avg("ratio").alias("ratio"))
        join_key = unique_column_name(df, f"{output_col}_url")
        lookup_df = urls_df.join(ratios_df, "id").select(
            F.col("url").alias(join_key), F.col("ratio").alias(output_col)
        )
        return skew_aware_join(
            df.withColumn(join_key, sanitize_text(url)).drop(output_col),
            lookup_df,
            [join_key],
        ).drop(join_key)

    return with_log_ratio


def _build_log_ratio_factory(
    counts: DataFrame, longest_context: int
) -> Callable[..., LogRatio]:
    """Return a factory that builds a :data:`LogRatio` from ``counts``, optionally omitting ``exclude_fold``."""
    if counts.count() > BROADCAST_COUNTS:
        return lambda exclude_fold=-1: _build_join_log_ratio(
            counts.filter(F.col("fold") != exclude_fold), longest_context
        )
    spark = counts.sparkSession
    local_counts = counts.toArrow()
    return lambda exclude_fold=-1: _build_broadcast_log_ratio(
        spark, local_counts.filter(pc.field("fold") != exclude_fold), longest_context
    )


def _build_broadcast_log_ratio(
    spark: SparkSession, counts: pa.Table, longest_context: int
) -> LogRatio:
    load_models = broadcast_model(
        spark,
        [
            MarkovModel.of(counts.filter(pc.equal(counts["rejected"], label)))
            for label in (True, False)
        ],
    )

    def init_scorer() -> Callable[[pa.Array], pa.Array]:
        rejected, accepted = load_models()
        return lambda urls: pa.array(
            rejected.mean_log_likelihood(urls, longest_context)
            - accepted.mean_log_likelihood(urls, longest_context)
        )

    return lambda df, url, output_col: df.withColumn(
        output_col, make_text_udf(init_scorer, "double")(url)
    )


def fit_log_ratio(
    examples: DataFrame, longest_context: int, sample_bytes: int | None = None
) -> LogRatio:
    """Fit both language models and return a function that adds each URL's mean log-likelihood ratio.

    The ratio compares the rejected model to the accepted one, both fitted on ``(url, rejected)`` rows.
    The models are variable-order: an unseen context backs off to shorter ones.
    """
    urls_df = (
        _deduplicate_urls(examples)
        if sample_bytes is None
        else _sample_urls(examples, sample_bytes)
    )
    return _build_log_ratio_factory(
        _count_ngrams(urls_df, longest_context), longest_context
    )()


@dataclass(frozen=True)
class UrlModel:
    """A log-likelihood ratio scorer and the linear calibration that maps its output to log odds of rejection."""

    with_log_ratio: LogRatio
    slope: float
    intercept: float

    def with_block_chance(self, df: DataFrame, url: str = "url") -> DataFrame:
        """Add ``block_chance``, the calibrated probability of rejection. Null URLs are scored as empty strings."""
        ratio_col = unique_column_name(df, "_ratio")
        block_prob = sigmoid(F.col(ratio_col) * self.slope + self.intercept)
        return (
            self.with_log_ratio(df, url, ratio_col)
            .withColumn("block_chance", block_prob)
            .drop(ratio_col)
        )


def _fit_calibration(
    ratios: np.ndarray, rejected: np.ndarray, counts: np.ndarray
) -> list[float]:
    """Fit the slope and intercept. Label smoothing assumes one wrong label per class, which keeps both finite."""
    signed = (
        np.column_stack([ratios, np.ones(len(ratios))])
        * np.where(rejected, 1, -1)[:, None]
    )
    smoothing = 1 / (
        np.where(rejected, counts[rejected].sum(), counts[~rejected].sum()) + 2
    )
    return minimize_logistic_loss(
        np.r_[signed, -signed],
        1e-9,
        np.r_[counts * (1 - smoothing), counts * smoothing],
    ).tolist()


def fit_url_model(
    examples: DataFrame,
    url: str = "url",
    rejected: str = "rejected",
    longest_context: int = 5,
    sample_bytes: int | None = None,
) -> UrlModel:
    """Fit a model on all URLs whose ``rejected`` is not null, and calibrate it by cross-validation (Platt, 1999).

    Each URL is weighted by its number of occurrences and scored out-of-fold for calibration. With no examples, every
    probability is 0.5. If ``sample_bytes`` is given, each class is fitted on at most that many bytes of distinct
    URLs, sampled by hash; for calibration, the sample is reweighted to the size of its class.
    """
    labelled_df = examples.select(
        sanitize_text(url).alias("url"), F.col(rejected).alias("rejected")
    )
    labelled_df = materialize(labelled_df.dropna())
    urls_df = (
        _deduplicate_urls(labelled_df)
        if sample_bytes is None
        else _sample_urls(labelled_df, sample_bytes)
    )
    make_log_ratio = _build_log_ratio_factory(
        _count_ngrams(urls_df, longest_context), longest_context
    )

    def score_held_out_fold(fold: int) -> DataFrame:
        held_out_df = make_log_ratio(exclude_fold=fold)(
            urls_df.filter(F.col("fold") == fold), "url", "ratio"
        )
        return held_out_df.select(
            F.round("ratio", 3).alias("ratio"), "rejected", "copies"
        )

    # Per-character ratios lie within a few hundred of zero, so rounding to three decimals bounds the histogram size.
    scored_df = reduce(
        DataFrame.union, map(score_held_out_fold, range(_CALIBRATION_FOLDS))
    )
    histogram = scored_df.groupBy("ratio", "rejected").sum("copies").toArrow()
    ratios, labels, copies = map(
        np.asarray,
        histogram.sort_by([("ratio", "ascending"), ("rejected", "ascending")]),
    )
    class_sizes = np.array(
        labelled_df.selectExpr("count_if(NOT rejected)", "count_if(rejected)").first()
    )
    class_weights = class_sizes / np.maximum(
        np.bincount(labels, copies, minlength=2), 1
    )
    coefficients = _fit_calibration(
        ratios, labels, copies * class_weights[labels.astype(int)]
    )
    return UrlModel(make_log_ratio(), *coefficients)


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    url: str = "url",
    model: UrlModel | None = None,
    max_block_probability: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and the model's ``block_chance``, overwriting existing columns.

    A matching rule sets the verdict. Other URLs, including null and malformed ones, are blocked if ``block_chance``
    exceeds ``max_block_probability``. If no ``model`` is given, one is fitted on the URLs that match a rule.
    URLs are never truncated, duplicate rows are preserved, and empty input gives empty output.
    """
    match = match_url_rule(url, rules)
    if model is None:
        model = fit_url_model(
            pages.select(
                F.col(url).alias("url"), (match["verdict"] == BLOCK).alias("rejected")
            )
        )
    scored_df = model.with_block_chance(pages, url)
    block_prob = F.col("block_chance")
    verdict = F.coalesce(
        match["verdict"],
        F.when(block_prob > max_block_probability, BLOCK).otherwise(ALLOW),
    )
    return expand_struct(
        scored_df,
        match.withField("verdict", verdict).withField("block_chance", block_prob),
    )
