"""Language identification by words first, backing off to character n-grams (Jauhiainen et al., 2016).

A known word scores its log frequency in each language. An unseen word scores the mean over its known
n-grams of the longest length that has any. Words are runs of letters and combining marks, lower-cased;
words and n-grams are represented by 64-bit hashes.

The model keeps everything that it has seen. While small it is broadcast. Beyond that only its commonest
words are, and the few other words of each text are joined with the rest. Both give the same predictions.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.llm.batches import (
    build_list_array,
    expand_ranges,
    records,
    mix64,
    broadcast_model,
    iter_slices,
    make_text_udf,
)
from hazecast.llm.columns import unique_column_name, sanitize_text, expand_struct
from hazecast.operators.skew import skew_aware_join, salted_join
from hazecast.session import materialize

UNDETERMINED_LANG = "und"
# The most entries to broadcast, at 17 bytes each. It chooses the plan, never the result.
MAX_BROADCAST_ENTRIES = 4_000_000

# Every text is credited with this many familiar words, so that a very short one is not judged on a rare word.
_FAMILIARITY_SMOOTHING = 2
_EVIDENCE_SCHEMA = "totals array<double>, n_words bigint, n_known double, n_familiar double, has_letter boolean, rest string"
_WHOLE_WORD_ORDER = 0
_COMBINING_MARK_FLAG = 1 << 21
_NGRAM_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# From documents, their text column and a new name to the documents with ``(lang_pred, score)`` under that name.
Predictor = Callable[[DataFrame, str, str], DataFrame]


def _normalize_code_point(point: int) -> int:
    """A letter's lower case, a mark with a flag above the code points, and zero for all else."""
    character = chr(point)
    if character.isalpha():
        return ord(character.lower()[0])
    return (
        point | _COMBINING_MARK_FLAG
        if unicodedata.category(character).startswith("M")
        else 0
    )


class _WordIndex:
    """The distinct words of some texts: ``hashes``, and for each occurrence its ``word`` and its ``text``."""

    def __init__(self, texts: pa.Array) -> None:
        points = np.frombuffer(
            " ".join(["", *texts.to_pylist(), ""]).encode("utf-32-le"), np.uint32
        )
        present = np.flatnonzero(np.bincount(points))
        folding = np.zeros(present[-1] + 1, np.uint32)
        folding[present] = [_normalize_code_point(point) for point in present.tolist()]
        self._folded = folding.take(points)

        inside = self._folded != 0
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        starts = edges[::2]
        sizes = edges[1::2] - edges[::2]
        firsts = np.cumsum(sizes) - sizes
        places = np.arange(sizes.sum()) - np.repeat(firsts, sizes)
        distinct = pa.array(
            np.add.reduceat(mix64(places << 22 | self._folded[inside]), firsts)
        ).dictionary_encode()
        self.hashes = distinct.dictionary.to_numpy()
        self.word = distinct.indices.to_numpy()
        example = np.empty(len(self.hashes), np.int64)
        example[self.word] = np.arange(len(self.word))
        self._starts = starts[example]
        self._ends = (starts + sizes)[example]

        lengths = pc.utf8_length(texts).to_numpy() + 1
        text_starts = np.cumsum(lengths) - lengths + 1
        self._n_texts = len(texts)
        self.text = np.searchsorted(text_starts, starts, "right") - 1
        self.has_letter = np.logical_or.reduceat(
            inside & (self._folded < _COMBINING_MARK_FLAG), text_starts
        )

    def features(self, words: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of ``words`` or of their n-grams, preceded by the position in ``words`` of each one's word.

        N-grams of two or more characters include the gaps on both sides.
        """
        if order == _WHOLE_WORD_ORDER:
            return np.arange(len(words)), self.hashes[words].view(np.int64)
        gap = int(order > 1)
        owner, at = expand_ranges(
            self._starts[words] - gap, self._ends[words] + gap - order + 1
        )
        hashes = np.full(len(at), order, np.uint64)
        for offset in range(order):
            hashes *= _NGRAM_HASH_MULTIPLIER
            hashes += self._folded[offset:].take(at)
        return owner, hashes.view(np.int64)

    def only(self, wanted: np.ndarray) -> pa.Array:
        """Each text reduced to its occurrences of the ``wanted`` words, with a space after each."""
        word = self.word[wanted[self.word]]
        text = self.text[wanted[self.word]]
        owner, at = expand_ranges(self._starts[word], self._ends[word] + 1)
        spelled = (
            np.maximum(self._folded[at] & _COMBINING_MARK_FLAG - 1, ord(" "))
            .astype("<u4")
            .tobytes()
            .decode("utf-32-le")
        )
        bounds = np.searchsorted(text[owner], np.arange(self._n_texts + 1)).tolist()
        return pa.array(
            [spelled[start:end] for start, end in pairwise(bounds)], pa.string()
        )


def _sum_by_feature(
    features: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    distinct = pa.array(features).dictionary_encode()
    return distinct.dictionary.to_numpy(), np.bincount(
        distinct.indices.to_numpy(), counts
    ).astype(np.int64)


def count_features(labelled: DataFrame, longest_gram: int) -> DataFrame:
    """``(lang, order, feature, count)`` over all of ``(lang, text)``; order 0 stands for whole words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                parts = [[] for _ in range(longest_gram + 1)]
                for words in map(
                    _WordIndex,
                    iter_slices(batch["text"].filter(pc.equal(batch["lang"], lang))),
                ):
                    uses = np.bincount(words.word)
                    for order, found in enumerate(parts):
                        owner, features = words.features(np.arange(len(uses)), order)
                        found.append(_sum_by_feature(features, uses[owner]))
                for order, found in enumerate(parts):
                    features, counts = _sum_by_feature(
                        *map(np.concatenate, zip(*found))
                    )
                    keys = {
                        "lang": pa.repeat(lang, len(counts)),
                        "order": np.full(len(counts), order, np.int32),
                    }
                    yield pa.record_batch(
                        {**keys, "feature": features, "count": counts}
                    )

    partial = labelled.mapInArrow(
        count, "lang string, order int, feature bigint, count bigint"
    )
    return partial.groupBy("lang", "order", "feature").agg(
        F.sum("count").alias("count")
    )


@dataclass(frozen=True)
class _Lexicon:
    """Entries in ascending order of ``features``: a language, its ``gain``, and whether it was seen more than once.

    A word is looked up by each of ``orders`` in turn. ``usual_share`` is each language's share of familiar words.
    """

    languages: pa.Array
    log_priors: np.ndarray
    usual_share: np.ndarray
    orders: Sequence[int]
    features: np.ndarray
    language: np.ndarray
    gain: np.ndarray
    repeated: np.ndarray

    @classmethod
    def of(
        cls, entries: DataFrame, traits: pa.Table, orders: Sequence[int]
    ) -> _Lexicon:
        table = (
            entries.select("feature", "language", "gain", "repeated")
            .toArrow()
            .sort_by("feature")
        )
        per_language = (
            np.log(traits["documents"].to_numpy()),
            traits["usual_share"].to_numpy(),
        )
        return cls(
            traits["lang"].combine_chunks(),
            *per_language,
            orders,
            *(column.to_numpy() for column in table),
        )

    def _word_scores(
        self, words: _WordIndex
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each distinct word's score per language, whether anything about it was known, and whether it is familiar."""
        n_languages = len(self.languages)
        scores, (known, familiar) = np.zeros(
            (len(words.hashes), n_languages)
        ), np.zeros((2, len(words.hashes)), bool)
        for order in self.orders:
            unseen = np.flatnonzero(~known)
            owner, features = words.features(unseen, order)
            distinct, which = np.unique(features, return_inverse=True)
            first, beyond = (
                np.searchsorted(self.features, distinct, side)[which]
                for side in ("left", "right")
            )
            feature, entry = expand_ranges(first, beyond)
            cell = owner[feature] * n_languages + self.language[entry]
            sums = np.bincount(
                cell, self.gain[entry], len(unseen) * n_languages
            ).reshape(-1, n_languages)
            n_found = np.bincount(owner[beyond > first], minlength=len(unseen))
            scores[unseen], known[unseen] = (
                sums / np.maximum(n_found, 1)[:, None],
                n_found > 0,
            )
            if order == _WHOLE_WORD_ORDER:
                familiar[feature[self.repeated[entry]]] = True
        return scores, known, familiar

    def _tally(self, words: _WordIndex) -> tuple[np.ndarray, ...]:
        """Which distinct words are known, and each text's totals and numbers of all, known and familiar words."""
        scores, known, familiar = self._word_scores(words)

        def per_text(values: np.ndarray) -> np.ndarray:
            return np.bincount(
                words.text, values[words.word], len(words.has_letter)
            ).astype(np.float64)

        totals = (
            np.column_stack([per_text(column) for column in scores.T]) + self.log_priors
        )
        return (
            known,
            totals,
            np.bincount(words.text, minlength=len(totals)),
            per_text(known),
            per_text(familiar),
        )

    def evidence(self, texts: pa.Array) -> pa.StructArray:
        """What the known words of each text add up to, and as ``rest`` the text without them."""
        words = _WordIndex(texts)
        known, totals, n_words, n_known, n_familiar = self._tally(words)
        counts = {"n_words": n_words, "n_known": n_known, "n_familiar": n_familiar}
        return records(
            totals=pa.array(list(totals)),
            **counts,
            has_letter=words.has_letter,
            rest=words.only(~known),
        )

    def identify(self, texts: pa.Array) -> pa.StructArray:
        if not len(self.languages):
            return records(
                lang_pred=pa.repeat(UNDETERMINED_LANG, len(texts)),
                score=np.zeros(len(texts)),
            )
        words = _WordIndex(texts)
        _, totals, n_words, n_known, n_familiar = self._tally(words)
        best = totals.argmax(axis=1)
        posterior = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
        familiarity = (n_familiar + _FAMILIARITY_SMOOTHING) / (
            self.usual_share[best] * n_words + _FAMILIARITY_SMOOTHING
        )
        return records(
            lang_pred=pc.if_else(
                words.has_letter, self.languages.take(best), UNDETERMINED_LANG
            ),
            score=posterior
            * np.minimum(n_known / np.maximum(n_words, 1), familiarity)
            * words.has_letter,
        )


def _get_backoff_orders(longest_gram: int) -> tuple[int, ...]:
    return _WHOLE_WORD_ORDER, *range(longest_gram, 0, -1)


def _make_broadcast_predictor(
    entries: DataFrame, traits: pa.Table, longest_gram: int
) -> Predictor:
    load = broadcast_model(
        entries.sparkSession,
        _Lexicon.of(entries, traits, _get_backoff_orders(longest_gram)),
    )
    predict = make_text_udf(lambda: load().identify, "lang_pred string, score double")
    return lambda docs, text, name: docs.withColumn(name, predict(text))


def _select_most_common_words(by_feature: DataFrame, n_entries: int) -> DataFrame:
    """At most ``n_entries`` entries: all those of the words whose count is at least some power of two."""
    words = by_feature.filter(F.col("order") == _WHOLE_WORD_ORDER).withColumn(
        "level", F.floor(F.log2("count"))
    )
    sizes = sorted(
        words.groupBy("level").agg(F.sum(F.size("gains"))).collect(), reverse=True
    )
    totals = accumulate(size for _, size in sizes)
    levels = [level for (level, _), total in zip(sizes, totals) if total <= n_entries]
    return words.filter(F.col("level").isin(levels)).select(
        "feature", F.inline("gains"), "repeated"
    )


def _lookup_word_scores(
    words: DataFrame, by_feature: DataFrame, longest_gram: int
) -> DataFrame:
    """``(word, gains, familiar)`` for each ``spelling`` of which anything is known, from its first such backoff."""

    def spelled(rows: DataFrame, orders: Sequence[int]) -> DataFrame:
        def features(spellings: pa.Array) -> pa.Array:
            found = _WordIndex(spellings)
            owner, hashes = map(
                np.concatenate,
                zip(*[found.features(found.word, order) for order in orders]),
            )
            return build_list_array(
                np.sort(owner), pa.array(hashes[np.argsort(owner)]), len(spellings)
            )

        feature = F.explode(
            make_text_udf(lambda: features, "array<bigint>")("spelling")
        )
        return materialize(rows.select("word", feature.alias("feature")))

    def by_grams(rows: DataFrame, orders: Sequence[int]) -> DataFrame:
        word = Window.partitionBy("word")
        grams = by_feature.filter(F.col("order").isin(*orders))
        found = salted_join(spelled(rows, orders), grams, ["feature"])
        used = found.withColumn("longest", F.max("order").over(word)).filter(
            "order = longest"
        )
        gains = used.withColumn("n", F.count("*").over(word)).select(
            "word", "n", F.inline("gains")
        )
        means = gains.groupBy("word", "language").agg(F.expr("sum(gain / n) AS gain"))
        scores = means.groupBy("word").agg(
            F.collect_list(F.struct("language", "gain")).alias("gains")
        )
        return materialize(scores.withColumn("familiar", F.lit(False)))

    seen = spelled(words, [_WHOLE_WORD_ORDER]).join(
        by_feature.filter(F.col("order") == _WHOLE_WORD_ORDER), "feature"
    )
    scored = materialize(seen.selectExpr("word", "gains", "repeated AS familiar"))
    # Nearly every unseen word has a known gram of the longest length, and is spared the shorter ones.
    for orders in filter(None, ([longest_gram], range(1, longest_gram))):
        scored = scored.union(by_grams(words.join(scored, "word", "anti"), orders))
    return scored


def _predict_from_evidence(
    evidence: DataFrame, by_feature: DataFrame, traits: pa.Table, longest_gram: int
) -> DataFrame:
    """``(digest, result)`` from the ``evidence`` of the common words and the stored scores of the rest."""
    uses = evidence.select(
        "digest", F.explode(F.split("rest", " ")).alias("spelling")
    ).filter("spelling != ''")
    uses = uses.withColumn("word", F.xxhash64("spelling"))
    scores = _lookup_word_scores(
        materialize(uses.select("word", "spelling").distinct()),
        by_feature,
        longest_gram,
    )
    # A word is counted with the first of its languages.
    by_language = (
        salted_join(uses, scores, ["word"])
        .select("digest", "familiar", F.posexplode("gains").alias("nth", "own"))
        .groupBy("digest", "own.language")
        .agg(
            *map(
                F.expr,
                (
                    "sum(own.gain) gain",
                    "count_if(nth = 0) known",
                    "count_if(nth = 0 AND familiar) familiar",
                ),
            )
        )
    )
    sums = (
        "map_from_entries(collect_list(struct(language, gain))) gains",
        "sum(known) known",
        "sum(familiar) familiar",
    )
    both = evidence.join(
        by_language.groupBy("digest").agg(*map(F.expr, sums)), "digest", "left"
    ).selectExpr(
        "digest",
        "transform(totals, (total, language) -> total + zeroifnull(gains[language])) AS totals",
        "n_words",
        "(n_known + zeroifnull(known)) / n_words AS coverage",
        "n_familiar + zeroifnull(familiar) AS n_familiar",
    )
    top = F.array_max("totals")
    best = F.array_position("totals", top) - 1
    odds = F.aggregate(
        "totals", F.lit(0.0), lambda so_far, total: so_far + F.exp(total - top)
    )
    usual = F.lit(traits["usual_share"].to_pylist())[best] * F.col("n_words")
    score = (
        F.least(
            "coverage",
            (F.col("n_familiar") + _FAMILIARITY_SMOOTHING)
            / (usual + _FAMILIARITY_SMOOTHING),
        )
        / odds
    )
    result = F.struct(
        F.lit(traits["lang"].to_pylist())[best].alias("lang_pred"), score.alias("score")
    )
    return both.select("digest", result.alias("result"))


def _digest(text: str) -> Column:
    return F.unhex(F.substring(F.sha2(sanitize_text(text), 256), 1, 32)).alias("digest")


def _make_join_predictor(
    entries: DataFrame, traits: pa.Table, longest_gram: int, broadcast_entries: int
) -> Predictor:
    facts = (
        "collect_list(struct(language, gain)) AS gains",
        "sum(count) AS count",
        "bool_or(repeated) AS repeated",
    )
    by_feature = materialize(
        entries.groupBy("feature", "order").agg(*map(F.expr, facts))
    )
    common = _Lexicon.of(
        _select_most_common_words(by_feature, broadcast_entries),
        traits,
        [_WHOLE_WORD_ORDER],
    )
    load = broadcast_model(entries.sparkSession, common)
    weigh = make_text_udf(lambda: load().evidence, _EVIDENCE_SCHEMA)

    def predict(docs: DataFrame, text: str, name: str) -> DataFrame:
        evidence = docs.select(_digest(text), F.inline(F.array(weigh(text)))).filter(
            "has_letter"
        )
        results = _predict_from_evidence(
            materialize(evidence.dropDuplicates(["digest"])),
            by_feature,
            traits,
            longest_gram,
        )
        # Under plain names no column can clash, and those that the caller drops stay out of the shuffle.
        plain = {f"column_{number}": own for number, own in enumerate(docs.columns)}
        keyed = docs.select(_digest(text), "*").toDF("digest", *plain)
        undetermined = F.struct(
            F.lit(UNDETERMINED_LANG).alias("lang_pred"), F.lit(0.0).alias("score")
        )
        found = skew_aware_join(keyed, results, ["digest"], "left")
        return found.select(*plain, F.coalesce("result", undetermined)).toDF(
            *plain.values(), name
        )

    return predict


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted model, held by the executors or in a table."""

    predict: Predictor

    def identify(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``lang_pred`` and ``score``, in place of any columns so named, to every row, repeated ones too.

        The score is the language's posterior, lowered as far as the text falls short of that language's usual
        share of familiar words (those seen at least twice) or has words of which nothing is known. So random
        letters score near 0, even if they were among the training texts. Texts of any length are read whole.

        A text that is null or has no letter is ``und`` with score 0, as are all texts if nothing was learned.
        A language's prior is its number of training documents, and ties go to the first by name. No rows give none.
        """
        name = unique_column_name(docs, "_predicted")
        return expand_struct(self.predict(docs, text, name), F.col(name)).drop(name)

    def keep(
        self,
        docs: DataFrame,
        text: str = "text",
        languages: Sequence[str] | None = None,
        min_score: float = 0.5,
    ) -> DataFrame:
        """The unchanged rows that are in one of ``languages`` (by default any learned one) with that score."""
        name = unique_column_name(docs, "_predicted")
        lang = F.col(name)["lang_pred"]
        score = F.col(name)["score"]
        wanted = (
            lang != UNDETERMINED_LANG if languages is None else lang.isin(*languages)
        )
        return (
            self.predict(docs, text, name)
            .filter(wanted & (score >= min_score))
            .drop(name)
        )


def fit_identifier(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    longest_gram: int = 4,
    unseen_count: float = 0.01,
    broadcast_entries: int = MAX_BROADCAST_ENTRIES,
) -> LanguageIdentifier:
    """Count the words and n-grams of all documents with a language; repeated rows count each time.

    Everything seen is kept with its relative frequency. A language that lacks a feature gets the frequency of
    ``unseen_count`` in the largest language, which at any size lies below that of a feature seen once. A model of
    over ``broadcast_entries`` entries stays a table and gives the same predictions.
    """
    if longest_gram < 1 or not 0 < unseen_count < 1:
        raise ValueError(
            "longest_gram must be at least 1, and unseen_count between 0 and 1"
        )
    labelled = docs.filter(F.col(lang).isNotNull()).select(
        F.col(lang).alias("lang"), sanitize_text(text).alias("text")
    )
    counts = materialize(count_features(labelled, longest_gram))
    # A word seen three times would be familiar without any one of them, as the words of a new text have to be.
    sums = (
        "sum(count) AS total",
        "sum(IF(count > 2, count, 0)) / sum(count) AS usual_share",
    )
    totals = materialize(counts.groupBy("lang", "order").agg(*map(F.expr, sums)))
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("documents"))
    traits = (
        sizes.join(totals.filter(F.col("order") == _WHOLE_WORD_ORDER), "lang", "left")
        .fillna(0)
        .toArrow()
        .sort_by("lang")
    )

    floor = unseen_count / F.max("total").over(Window.partitionBy("order"))
    number = (
        F.array_position(
            F.lit(traits["lang"].to_pylist()).cast("array<string>"), F.col("lang")
        )
        - 1
    )
    scales = totals.withColumns(
        {"language": number.cast("int"), "unit": floor * F.col("total")}
    )
    entries = skew_aware_join(counts, scales, ["lang", "order"]).selectExpr(
        "feature",
        "order",
        "count",
        "language",
        "float(ln(count / unit)) AS gain",
        "count > 1 AS repeated",
    )
    if counts.count() <= broadcast_entries:
        return LanguageIdentifier(
            _make_broadcast_predictor(entries, traits, longest_gram)
        )
    return LanguageIdentifier(
        _make_join_predictor(entries, traits, longest_gram, broadcast_entries)
    )
