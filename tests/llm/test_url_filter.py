import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from hazecast.llm import queries, queries_sql, url_filter
from hazecast.llm.tables import read_table
from tests.compare import assert_same_rows, get_executed_plan
from tests.llm.corpus import fetch_sql_rows, table
from tests.made_up import frame

# All URLs are synthetic test data.
URL_MATCH_CASES = {
    "https://A.Example.ORG/es/X?q=/#f": (
        "a.example.org",
        "/es/X",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/123": (
        "example.org",
        "/en/123",
        "example.org/en/1",
        "block",
    ),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "x://com/de/://org/": ("com", "/de/://org/", "com/de/", "block"),
    "http://É.com/fr/\n": ("É.com", "/fr/\n", "com/fr/", "allow"),
    "http://example.org?/es/": ("example.org", "", None, None),
    "http://example.org:80/es/": ("example.org:80", "/es/", None, None),
    "http://borg/" + "a" * 50_000: ("borg", "/" + "a" * 50_000, None, None),
    "example.org/es/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def reference_witten_bell_score(training_urls, url, order):
    def extract_ngrams(text):
        data = b"\xfe" * order + text.encode().lower() + b"\xff"
        return [
            ([data[i - n : i] for n in range(order + 1)], data[i])
            for i in range(order, len(data))
        ]

    next_byte_counts = defaultdict(Counter)
    log_probs = []
    for contexts, byte in (
        ngram for text in training_urls for ngram in extract_ngrams(text)
    ):
        for context in contexts:
            next_byte_counts[context][byte] += 1
    for contexts, byte in extract_ngrams(url):
        prob = 1 / 256
        for counts in filter(None, map(next_byte_counts.get, contexts)):
            prob = (counts[byte] + len(counts) * prob) / (counts.total() + len(counts))
        log_probs.append(math.log(prob))
    return np.mean(log_probs)


@pytest.mark.parametrize("order", [0, 3, 6])
def test_log_ratio_matches_reference_witten_bell_model(spark, order):
    accepted = ["http://a.org/x", "http://ab.org/y", "http://a.org/x"]
    rejected = ["http://WIN.biz/é", ""]
    examples_df = frame(
        spark,
        "url string, rejected boolean",
        [(url, url in rejected) for url in accepted + rejected],
    )
    urls = ["http://a.org/y", "http://win.org/É", "", "漢", "漢"]
    with_log_ratio = url_filter.fit_log_ratio(examples_df, order)
    result_df = with_log_ratio(
        frame(spark, "url string", [(url,) for url in urls]), "url", "ratio"
    )
    assert_same_rows(
        result_df,
        [
            (
                u,
                reference_witten_bell_score(rejected, u, order)
                - reference_witten_bell_score(accepted, u, order),
            )
            for u in urls
        ],
    )


def test_rule_matching_on_edge_case_urls(spark):
    pages_df = table(
        spark, "pages", [(None, url, None) for url in URL_MATCH_CASES] * 2
    ).withColumn("host", F.lit(1))
    rows = url_filter.filter_urls(pages_df, queries.URL_RULES).collect()
    assert len(rows) == 2 * len(URL_MATCH_CASES)
    for row in rows:
        *expected_fields, verdict = URL_MATCH_CASES[row.url]
        assert [
            row.host,
            row.path,
            row.rule,
        ] == expected_fields and 0 <= row.block_chance <= 1
        assert row.verdict == (
            verdict or ("block" if row.block_chance > 0.5 else "allow")
        )


def test_allows_all_urls_without_training_examples(spark):
    verdicts_df = url_filter.filter_urls(
        table(spark, "pages", [(1, "http://a.net/", None)]), []
    )
    assert_same_rows(
        verdicts_df.select("rule", "verdict", "block_chance"), [(None, "allow", 0.5)]
    )


def test_query_rules_match_sql_and_model_predicts_both_classes(spark, medium_folder):
    verdicts = queries.url_verdicts(spark, medium_folder).drop("block_chance").collect()
    assert_same_rows(
        [row for row in verdicts if row.rule],
        fetch_sql_rows(medium_folder, queries_sql.URL_RULE_MATCHES_SQL),
    )
    assert len(verdicts) == 250 and {
        row.verdict for row in verdicts if not row.rule
    } == {"allow", "block"}


def test_first_rule_wins_when_lengths_tie(spark):
    rules = [
        url_filter.Rule("block", "a.org", "/"),
        url_filter.Rule("allow", "org", "/en"),
    ]
    pages_df = table(spark, "pages", [(1, "http://a.org/en", None)])
    result_df = pages_df.select(
        *[
            url_filter.match_url_rule("url", ordered_rules)["rule"]
            for ordered_rules in (rules, rules[::-1])
        ]
    )
    assert_same_rows(result_df, [("a.org/", "org/en")])


@pytest.mark.parametrize("sample_bytes", [url_filter.SAMPLE_BYTES, 8_000])
def test_held_out_accuracy_and_calibration(spark, large_folder, sample_bytes):
    is_rejected = (
        url_filter.match_url_rule("url", queries.URL_RULES)["verdict"] == "block"
    )
    labelled_df = (
        read_table(spark, large_folder, "pages")
        .withColumn("rejected", is_rejected)
        .dropna()
    )
    is_held_out = F.crc32("url") % 3 == 0
    model = url_filter.fit_url_model(
        labelled_df.filter(~is_held_out), sample_bytes=sample_bytes
    )
    scored_df = model.with_block_chance(labelled_df.filter(is_held_out)).select(
        "rejected", "block_chance"
    )
    labels, probs = np.array(scored_df.collect()).T
    assert np.mean((probs > 0.5) == labels) > 0.95 and probs.mean() == pytest.approx(
        labels.mean(), abs=0.03
    )
    assert "Exchange" not in get_executed_plan(scored_df)


def test_sample_is_capped_per_class_and_not_dominated_by_one_url(spark):
    urls_df = spark.range(9_000).selectExpr(
        "'http://a.org/' || md5(string(id % 3 * id)) url", "id % 50 = 1 rejected"
    )
    class_counts_df = (
        url_filter._sample_urls(urls_df, 4_600)
        .groupBy("rejected")
        .agg(F.count_distinct("url"))
    )
    assert_same_rows(class_counts_df, [(False, 100), (True, 100)])


def test_custom_model_preserves_edge_case_urls_duplicate_rows_and_conflicting_columns(
    spark,
):
    accepted = ["http://a.org/x"]
    rejected = ["http://b.com/de/"]
    examples_df = frame(
        spark, "url string, rejected boolean", [(*accepted, False), (*rejected, True)]
    )
    conflicting_columns = {
        name: F.lit(1) for name in ("_ratio", "copies", "fold", "a.b", "block_chance")
    }
    pages_df = table(
        spark, "pages", [(1, url, None) for url in URL_MATCH_CASES] * 2
    ).withColumns(conflicting_columns)
    model = url_filter.UrlModel(url_filter.fit_log_ratio(examples_df, 5), 1.0, 0.0)
    odds_by_url = {
        url: math.exp(
            reference_witten_bell_score(rejected, url or "", 5)
            - reference_witten_bell_score(accepted, url or "", 5)
        )
        for url in URL_MATCH_CASES
    }
    result_df = url_filter.filter_urls(pages_df, queries.URL_RULES, model=model).select(
        "url", "_ratio", "block_chance"
    )
    assert_same_rows(
        result_df,
        [(url, 1, odds / (1 + odds)) for url, odds in odds_by_url.items()] * 2,
    )
    assert url_filter.filter_urls(
        pages_df.limit(0), queries.URL_RULES, model=model
    ).isEmpty()


def test_model_trains_on_all_labelled_urls(spark):
    accepted = [f"http://a.org/{n}/" + "abcdefg"[n % 7] * 5_000 for n in range(500)]
    rejected = ["http://b.com/"]
    assert sum(map(len, accepted)) > url_filter.SAMPLE_BYTES
    examples_df = frame(
        spark,
        "url string, rejected boolean",
        [(url, url in rejected) for url in accepted + rejected],
    )
    model = url_filter.fit_url_model(examples_df, longest_context=0)

    def mean_log_likelihood(training_urls):
        counts = Counter(b"".join(url.encode() + b"\xff" for url in training_urls))
        return np.mean(
            [
                math.log(
                    (counts[byte] + len(counts) / 256) / (counts.total() + len(counts))
                )
                for byte in b"az\xff"
            ]
        )

    result_df = model.with_log_ratio(
        frame(spark, "url string", [("az",)]), "url", "ratio"
    )
    assert_same_rows(
        result_df,
        [("az", mean_log_likelihood(rejected) - mean_log_likelihood(accepted))],
    )


@pytest.mark.parametrize("rejected", [["http://WIN.biz/é", ""], []])
def test_model_too_large_to_broadcast_gives_same_log_ratios(
    spark, monkeypatch, rejected
):
    monkeypatch.setattr(url_filter, "BROADCAST_COUNTS", 0)
    accepted = ["http://a.org/x", "http://ab.org/y"] * 2
    urls = ["http://a.org/y", "http://win.org/É", "", None, "漢"] * 2
    examples_df = frame(
        spark,
        "url string, rejected boolean",
        [(url, url in rejected) for url in accepted + rejected],
    )
    result_df = url_filter.fit_log_ratio(examples_df, 6)(
        frame(spark, "url string", [(url,) for url in urls]), "url", "ratio"
    )
    expected_ratios = [
        reference_witten_bell_score(rejected, url or "", 6)
        - reference_witten_bell_score(accepted, url or "", 6)
        for url in urls
    ]
    assert_same_rows(result_df, zip(urls, expected_ratios))
