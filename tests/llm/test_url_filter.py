"""URL filter tests. All URLs are synthetic."""

import math
import re
from collections import Counter
from dataclasses import replace

import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from netweir.llm.queries import URL_RULES, url_verdicts
from netweir.llm.url_filter import (
    UrlRule,
    Segmenter,
    count_words,
    fit_url_model,
    has_seed_word,
    classify_urls,
    delimited_url_parts,
    split_urls,
)
from tests.llm.samples import read_corpus_table, get_executed_plan

BENIGN_URLS = [
    "http://city-library.example/opening-hours",
    "https://garden-news.example/best-roses",
    "http://a.example/roads",
]
SPAM_URLS = [
    "https://lucky-casino.example/bonus-spins",
    "https://cheap-pills.example/bonus",
    "http://luckypoker.example/",
]


def pages(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")


def reference_rule_verdict(url):
    """Return the expected host, path, longest matching rule and its verdict, computed in plain Python."""
    after_scheme = (url or "").partition("://")[2]
    host = re.split("[/?#]", after_scheme)[0]
    host, path = (
        host.encode().lower().decode(),
        re.split("[?#]", after_scheme[len(host) :])[0],
    )
    matching_rules = [
        rule
        for rule in URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    rule = max(
        matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
    )
    return host, path, rule and rule.host + rule.path, rule and rule.verdict


@pytest.fixture(scope="module")
def model(spark):
    df = pages(spark, BENIGN_URLS * 6 + SPAM_URLS * 3)
    return fit_url_model(
        df, count_words(df, delimited_url_parts(F.col("url"))), has_seed_word()
    )


@settings(max_examples=200, deadline=None)
@for_all(st.text("abc", max_size=9))
def test_viterbi_finds_minimum_cost_segmentation(name):
    segmenter = Segmenter({"a": 3, "ab": 9, "bab": 2, "cc": 1, "abca": 5})

    def compute_cost(words):
        unknown_costs = [
            min(len(words), 2) * segmenter.unknown_cost + len(word) * math.log(26)
            for word in words
        ]
        return sum(
            segmenter.costs.get(word, unknown_cost)
            for word, unknown_cost in zip(words, unknown_costs)
        )

    def enumerate_splits(text):
        return [
            [text[:size], *tail]
            for size in range(1, len(text) + 1)
            for tail in enumerate_splits(text[size:])
        ] or [[]]

    assert "".join(segmenter.split(name)) == name
    assert compute_cost(segmenter.split(name)) == pytest.approx(
        min(map(compute_cost, enumerate_splits(name)))
    )


def test_segments_and_classifies_unseen_compound_hosts(spark, model):
    expected = {
        "https://BestCasinoBonus.example/": (
            ["best", "casino", "bonus", "example"],
            "block",
        ),
        "https://luckycheap24.example/bonus%2Dspins": (
            ["lucky", "cheap", "example"],
            "block",
        ),
        "https://citygardennews.example/": (
            ["city", "garden", "news", "example"],
            "allow",
        ),
        "https://cityroads.example/": (["city", "roads", "example"], "allow"),
        "https://threads.example/": (["threads", "example"], "allow"),
        "https://quorvith.example/": (["quorvith", "example"], "allow"),
    }
    classified = classify_urls(pages(spark, expected), model).collect()
    assert {row.url: (row.host_words, row.verdict) for row in classified} == expected


@pytest.mark.parametrize("factor", [1, 1000, 1_000_000])
def test_compound_host_classification_is_invariant_to_word_count_scale(spark, factor):
    expected = {
        "https://buyviagra.example/": (["buy", "viagra", "example"], "block"),
        "https://happypills.example/": (["happy", "pills", "example"], "block"),
        "https://oldgarden.example/": (["old", "garden", "example"], "allow"),
        "https://threads.example/": (["threads", "example"], "allow"),
        "https://specialist.example/": (["specialist", "example"], "allow"),
    }
    df = pages(spark, [*BENIGN_URLS * 6, *SPAM_URLS * 3, *expected])
    text = delimited_url_parts(F.col("url"))
    counts = count_words(df, text)
    observed = count_words(df, text, known=["casino"]).common
    scaled = replace(
        counts,
        common=counts.common
        | {word: count * factor for word, count in observed.items()},
    )
    classified = classify_urls(
        pages(spark, expected), fit_url_model(df, scaled, has_seed_word())
    ).collect()
    assert {row.url: (row.host_words, row.verdict) for row in classified} == expected


def test_segments_known_word_seen_once_in_large_table(spark):
    text = F.when(F.col("id") == 0, "lotto").otherwise("city garden news")
    counts = count_words(spark.range(100_000), text, known=["lotto"])
    segmented = split_urls(pages(spark, ["http://megalotto.example/"]), counts)
    assert segmented.first().host_words == ["mega", "lotto", "example"]


def test_rare_words_excluded_from_broadcast_are_still_used(spark):
    corpus = pages(
        spark,
        BENIGN_URLS * 6 + SPAM_URLS * 3 + ["http://a.example/zymurgy-%C3%A9clair"],
    )
    edge_case_urls = [
        None,
        "",
        "http://Zymurgy%C3%89clairRoads.example/",
        f"http://{'q' * 21}zymurgy{'cityroses' * 40}/bestroses",
    ]
    df = pages(spark, (edge_case_urls + SPAM_URLS) * 2).withColumns(
        {"word": F.lit(1), "stretch": F.lit(2), "count": F.lit(3)}
    )

    def fit_and_classify(max_common_words: int):
        counts = count_words(
            corpus,
            delimited_url_parts(F.col("url")),
            ["casino", "poker"],
            max_common_words,
        )
        assert (
            (counts.rare is None)
            == ("zymurgy" in counts.common)
            == (max_common_words > 1)
        )
        return (
            classify_urls(df, fit_url_model(corpus, counts, has_seed_word()))
            .orderBy("page_id")
            .collect()
        )

    small_vocab_result = fit_and_classify(1)
    assert small_vocab_result == fit_and_classify(1000)
    assert small_vocab_result[2].host_words == ["zymurgy", "éclair", "roads", "example"]


def test_probabilities_match_multinomial_naive_bayes(spark, model):
    def get_tokens(row):
        return [
            *(("host", word) for word in row.host_words),
            *(("path", word) for word in row.path_words),
        ]

    benign_counts, spam_counts = (
        Counter(
            token
            for row in split_urls(pages(spark, urls), model.word_counts).collect()
            for token in get_tokens(row)
        )
        for urls in (BENIGN_URLS * 6, SPAM_URLS * 3)
    )
    for row in classify_urls(
        pages(spark, [*BENIGN_URLS, *SPAM_URLS, "http://lucky-garden.test/", None]),
        model,
    ).collect():
        known_tokens = [
            token for token in get_tokens(row) if token in benign_counts + spam_counts
        ]
        benign_score, spam_score = (
            class_size
            * math.prod(
                (counts[token] + 0.1)
                / (counts.total() + 0.1 * len(benign_counts + spam_counts))
                for token in known_tokens
            )
            for class_size, counts in ((18, benign_counts), (9, spam_counts))
        )
        assert row.block_probability == pytest.approx(
            spam_score / (benign_score + spam_score), abs=1e-6
        )


def test_rules_match_reference_on_edge_case_urls(spark, model):
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "http://example.org",
        "http://org/",
        "http://borg/",
        "x://.org/",
    ]
    urls += [
        "HTTP://WWW.Example.ORG/es/1",
        "http://example.org/ES/",
        "http://badexample.org/es/",
        "http://É.com/de/",
    ]
    urls += [
        "http://example.org/en/10?a=/b#c",
        "http://example.org?/es/",
        "http://example.org:80/es/",
    ]
    urls += [
        "http://casino.com/fr/bonus",
        "http://a\nb.com/de/\n#x",
        f"http://{'ab.' * 50_000}com/de/{'x' * 100_000}",
    ]
    urls += ["a://b://com/de/"]
    for row in classify_urls(pages(spark, urls), model, URL_RULES).collect():
        host, path, rule, verdict = reference_rule_verdict(row.url)
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == (
            verdict or ("block" if row.block_probability > 0.5 else "allow")
        )


def test_handles_rule_ties_duplicate_urls_and_column_name_conflicts(spark, model):
    df = pages(spark, ["http://a.b/cd"] * 2).withColumns(
        {"host": F.lit(1), "verdict": F.lit(2), "bad": F.lit(3)}
    )
    classified = classify_urls(
        df, model, [UrlRule("allow", "a.b", "/"), UrlRule("block", "B", "/cd")]
    )
    assert (
        classified.select("host", "rule", "verdict", "bad").collect()
        == [("a.b", "b/cd", "block", 3)] * 2
    )
    assert "Exchange" not in get_executed_plan(classified)


def test_empty_training_set_allows_all_urls(spark):
    empty_df = pages(spark, [])
    empty_model = fit_url_model(
        empty_df, count_words(empty_df, F.col("url")), has_seed_word()
    )
    assert {
        row.verdict
        for row in classify_urls(pages(spark, SPAM_URLS), empty_model).collect()
    } == {"allow"}
    assert classify_urls(empty_df, empty_model).collect() == []


def test_url_verdicts(spark, corpus_dir):
    urls = {
        page["page_id"]: page["url"] for page in read_corpus_table(corpus_dir, "pages")
    }
    rows = url_verdicts(spark, corpus_dir).collect()
    assert sorted(row.page_id for row in rows) == sorted(urls)
    for row in rows:
        host, path, rule, verdict = reference_rule_verdict(urls[row.page_id])
        is_spam = re.search(r"\b(ads|adult|bets|casino|pills|spam)\b", host)
        assert row[1:5] == (
            host,
            path,
            rule,
            verdict or ("block" if is_spam else "allow"),
        )
