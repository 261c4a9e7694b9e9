"""Text quality scoring with a Bradley-Terry model.

A document's strength is a linear function of features of its full text, and the probability that one document
is preferred to another is the sigmoid of their difference in strength. The weights are fitted on a bounded
sample of preference pairs. The pass threshold is a quantile of the strengths of all documents.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.llm.batches import to_utf8_bytes, find_run_starts, make_text_udf
from hazecast.llm.columns import columns_except, expand_struct
from hazecast.llm.logistic import minimize_logistic_loss, sigmoid
from hazecast.operators.skew import skew_aware_join, salted_join
from hazecast.session import materialize

MAX_PAIRS = 30_000

# Byte classes. Lowercase letters and all non-ASCII bytes share one additional default class.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n\r",
    ".,;:",
    "!?",
    "'\"()-/@_=",
    "#$%&*+<>[\\]^`{|}~" + "".join(map(chr, [*range(9), 11, 12, *range(14, 32), 127])),
)
_BYTE_CLASS_TABLE = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES, 1)
            if chr(byte) in members
        ),
        0,
    )
    for byte in range(256)
)
_N_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_MAX_WORD_LENGTH = 12
_N_FEATURES = _N_BYTE_CLASSES**2 + _MAX_WORD_LENGTH + 5

# Histogram bins round asinh(strength) to this many decimals, keeping the result small enough to collect to the driver.
_DECIMALS = 4


def _duplicate_ratio(hashes: np.ndarray) -> float:
    return (
        1 - len(find_run_starts(np.sort(hashes))) / len(hashes) if len(hashes) else 0.0
    )


def extract_text_features(text: bytes) -> np.ndarray:
    """Return features in [0, 1]: byte-class transitions, word-length frequencies and five repetition metrics."""
    classes = np.frombuffer((b" " + text + b" ").translate(_BYTE_CLASS_TABLE), np.uint8)
    transitions = np.bincount(
        classes[:-1] * _N_BYTE_CLASSES + classes[1:], minlength=_N_BYTE_CLASSES**2
    ) / (len(text) + 1)

    words = text.split()
    lines = list(filter(None, text.splitlines()))
    n_words = max(len(words), 1)
    lengths = np.minimum(
        np.fromiter(map(len, words), np.int64, len(words)), _MAX_WORD_LENGTH
    )
    hashes = np.fromiter(map(hash, words), np.int64, len(words))
    max_word_count = np.diff(find_run_starts(np.sort(hashes)), append=len(words)).max(
        initial=1
    )
    repetition = [
        (max_word_count - 1) / n_words,
        np.count_nonzero(hashes[1:] == hashes[:-1]) / n_words,
        _duplicate_ratio(hashes),
        _duplicate_ratio(hashes[:-2] + 31 * hashes[1:-1] + 961 * hashes[2:]),
        1 - len(set(lines)) / len(lines) if lines else 0.0,
    ]
    word_lengths = np.bincount(lengths, minlength=_MAX_WORD_LENGTH + 1)[1:] / n_words
    return np.concatenate([np.sqrt(transitions), word_lengths, repetition])


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.array([extract_text_features(text) for text in to_utf8_bytes(texts)])


@dataclass(frozen=True)
class Ranker:
    """Fitted Bradley-Terry weights."""

    weights: tuple[float, ...]

    def strength(self, text: Column | str) -> Column:
        """Return the log odds that the text is preferred to a text of strength zero."""
        weights = np.array(self.weights)

        def kernel(texts: pa.Array) -> pa.Array:
            return pa.array((_build_feature_matrix(texts) * weights).sum(axis=1))

        return make_text_udf(lambda: kernel, "double")(text)


def _sample_by_hash(df: DataFrame, max_rows: int) -> pa.Table:
    """Collect a deterministic sample of at most ``max_rows`` distinct rows, selected and ordered by hash."""
    return (
        df.distinct()
        .orderBy(F.xxhash64(*df.columns), *df.columns)
        .limit(max_rows)
        .toArrow()
    )


def preferences_from_labels(
    labels: DataFrame,
    id_column: str = "doc_id",
    label_column: str = "quality",
    max_pairs: int = MAX_PAIRS,
) -> DataFrame:
    """Build at most ``max_pairs`` ``(winner, loser)`` rows, each pairing a document labelled 1 with one labelled 0.

    Documents within a class appear about equally often. The result is empty unless both classes are present.
    """
    winners, losers = (
        _sample_by_hash(
            labels.filter(F.col(label_column) == value).select(id_column).dropna(),
            max_pairs,
        )[0]
        for value in (1, 0)
    )
    indices = np.arange(min(max_pairs, len(winners) * len(losers)))
    shuffled = np.random.default_rng(0).permutation(indices)
    pairs = {
        "winner": winners.take(indices % len(winners)),
        "loser": losers.take(shuffled % len(losers)),
    }
    return labels.sparkSession.createDataFrame(pa.table(pairs))


def fit_ranker(
    docs: DataFrame,
    preferences: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_pairs: int = MAX_PAIRS,
    ridge: float = 1e-5,
) -> Ranker:
    """Minimise the logistic loss on the feature differences of at most ``max_pairs`` preference pairs.

    Pairs that reference a missing document are ignored, and only one text is used per duplicate id. With no pairs,
    all texts have the same strength.
    """
    pairs = _sample_by_hash(preferences.select("winner", "loser").dropna(), max_pairs)
    sampled_ids = docs.sparkSession.createDataFrame(pairs).select(
        F.explode(F.array("winner", "loser")).alias("id")
    )
    texts = docs.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text")
    ).join(F.broadcast(sampled_ids), "id", "semi")
    features_udf = make_text_udf(
        lambda: lambda batch: pa.array(list(_build_feature_matrix(batch))),
        "array<double>",
    )
    feature_table = (
        texts.select("id", features_udf("text").alias("features"))
        .groupBy("id")
        .agg(F.max("features"))
        .toArrow()
    )

    features = dict(zip(feature_table[0].to_pylist(), feature_table[1].to_numpy()))
    differences = [
        features[winner] - features[loser]
        for winner, loser in zip(
            pairs["winner"].to_pylist(), pairs["loser"].to_pylist()
        )
        if winner in features and loser in features
    ]
    return Ranker(
        tuple(
            minimize_logistic_loss(
                np.reshape(differences, (-1, _N_FEATURES)), ridge
            ).tolist()
        )
    )


@dataclass(frozen=True)
class StrengthHistogram:
    """Document counts per narrow strength bin, ascending: total, labelled 1 (``good``) and labelled 0 (``bad``)."""

    strengths: np.ndarray
    documents: np.ndarray
    good: np.ndarray
    bad: np.ndarray

    @classmethod
    def of(
        cls,
        scored_docs: DataFrame,
        labels: DataFrame,
        id_column: str,
        label_column: str,
    ) -> StrengthHistogram:
        """Build the histogram over all of ``scored_docs``, which must have the id and ``strength`` columns."""
        label_flags = labels.groupBy(id_column).agg(
            F.bool_or(F.col(label_column) == 1).alias("good"),
            F.bool_or(F.col(label_column) == 0).alias("bad"),
        )
        joined = salted_join(
            scored_docs.select(id_column, "strength"), label_flags, [id_column], "left"
        )
        strength_bin = F.sinh(F.round(F.asinh("strength"), _DECIMALS)).alias("strength")
        counts = joined.groupBy(strength_bin).agg(
            F.count("*"), F.count_if("good"), F.count_if("bad")
        )
        return cls(
            *(
                column.to_numpy()
                for column in counts.toArrow().sort_by("strength").columns
            )
        )

    def _cuts(self) -> np.ndarray:
        """Return candidate thresholds: one below all bins, one between each adjacent pair, and one above all."""
        padded = np.r_[self.strengths[:1] - 2, self.strengths, self.strengths[-1:] + 2]
        return (padded[:-1] + padded[1:]) / 2 if len(padded) else np.zeros(1)

    def _shares(self) -> np.ndarray:
        return np.r_[0, np.cumsum(self.documents)] / max(self.documents.sum(), 1)

    def quantile(self, fraction: float) -> float:
        """Return the threshold whose rejection rate is closest to ``fraction``; ties pass or fail together."""
        return self._cuts()[np.abs(self._shares() - fraction).argmin()].item()

    def calibrated_share(self) -> float:
        """Return the rejection rate with the fewest label errors and widest margin, or 0 without negative labels."""
        if not self.bad.any():
            return 0.0
        errors = np.r_[0, np.cumsum(self.good - self.bad)]
        thresholds = self._cuts()
        best_indices = np.flatnonzero(errors == errors.min())
        midpoint = (thresholds[best_indices[0]] + thresholds[best_indices[-1]]) / 2
        return self._shares()[
            best_indices[np.abs(thresholds[best_indices] - midpoint).argmin()]
        ].item()


@dataclass(frozen=True)
class QualityClassifier:
    """A ranker and the strength threshold (``bar``) that a text must reach to pass."""

    ranker: Ranker
    bar: float

    def verdict(self, strength: Column) -> Column:
        """Return ``score`` (probability of being preferred to a text at the threshold) and ``predicted`` (1 if >= 0.5)."""
        score = sigmoid(strength - self.bar)
        return F.struct(
            score.alias("score"), (score >= 0.5).cast("int").alias("predicted")
        )

    def classify(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``score`` and ``predicted`` to every row, including duplicates, replacing columns with those names.

        Null and empty texts get the same well-defined score. Texts are never truncated. Empty input gives empty output.
        """
        return expand_struct(docs, self.verdict(self.ranker.strength(text_column)))

    def keep(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Return the rows that pass the threshold, unchanged."""
        return docs.filter(
            self.verdict(self.ranker.strength(text_column))["predicted"] == 1
        )

    def keep_ranked(
        self,
        docs: DataFrame,
        scored_docs: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Filter like :meth:`keep`, reusing the strengths from :func:`fit_classifier` to avoid rescoring."""
        rejected_keys = (
            scored_docs.filter(self.verdict(F.col("strength"))["predicted"] == 0)
            .select("identity")
            .distinct()
        )
        keyed = docs.select(
            _identity(id_column, text_column),
            F.struct(*columns_except(docs)).alias("row"),
        )
        return skew_aware_join(keyed, rejected_keys, ["identity"], "anti").select(
            "row.*"
        )


def _identity(id_column: str, text_column: str) -> Column:
    """Build a join key that distinguishes different texts with the same id. The struct makes it null-safe."""
    return F.struct(
        F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text")
    ).alias("identity")


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    reject_share: float | None = None,
    max_pairs: int = MAX_PAIRS,
) -> tuple[QualityClassifier, DataFrame]:
    """Fit a classifier on 0/1 labels, with its threshold at the ``reject_share`` quantile of all document strengths.

    By default, ``reject_share`` is calibrated on all labels. Null labels and labels for missing documents are
    ignored. Also returns each document's id and ``strength``, so that callers can avoid rescoring.
    """
    labels = materialize(
        labels.select(id_column, label_column).join(
            docs.select(id_column).distinct(), id_column, "semi"
        )
    )
    ranker = fit_ranker(
        docs,
        preferences_from_labels(labels, id_column, label_column, max_pairs),
        id_column,
        text_column,
        max_pairs,
    )
    scored_docs = materialize(
        docs.select(
            id_column,
            _identity(id_column, text_column),
            ranker.strength(text_column).alias("strength"),
        )
    )
    histogram = StrengthHistogram.of(scored_docs, labels, id_column, label_column)
    rejection_rate = (
        histogram.calibrated_share() if reject_share is None else reject_share
    )
    return QualityClassifier(ranker, histogram.quantile(rejection_rate)), scored_docs
