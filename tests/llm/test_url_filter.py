"""Tests for URL rules, word segmentation (against brute force) and naive Bayes. All URLs are synthetic."""

import math
import random
from itertools import product

import pytest

from newsflow.llm import queries, segmentation, url_filter
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import with_conflicting_columns
from tests.made_up import frame

WORDS = "best casino bonus garden tips poker news city the rapist therapist example com net".split()


@pytest.fixture(scope="module")
def word_counts(spark):
    return segmentation.count_words(
        frame(spark, "text string", [(" ".join(WORDS),), (None,)] * 9)
    )


def test_viterbi_finds_maximum_likelihood_segmentation():
    rng = random.Random(0)
    counts = {
        "".join(rng.choices("abc", k=1 + n % 4)): rng.randint(1, 99) for n in range(20)
    }

    def likelihood(words):
        return math.prod(counts.get(word, 26 ** -len(word)) / 1002 for word in words)

    for _ in range(100):
        name = "".join(rng.choices("abcd", k=rng.randint(1, 9)))
        separator_combos = product(["", " "], repeat=len(name))
        max_likelihood = max(
            likelihood("".join(map("".join, zip(name, seps))).split())
            for seps in separator_combos
        )
        words = segmentation.find_best_segmentation(name, counts, 1000)
        assert "".join(words) == name and math.isclose(
            likelihood(words), max_likelihood
        )


def test_segments_names_using_vocabulary_join(spark, word_counts):
    segmentations = [
        ["best", "casino", "bonus"],
        ["therapist"],
        ["zzq", "garden"],
        ["qqq"],
        ["qqq"],
    ]
    names_df = frame(
        spark, "name string", [("".join(words),) for words in segmentations]
    )
    result_df = segmentation.segment_names(names_df, word_counts).select("words")
    assert_rows(result_df, [(words,) for words in segmentations[:4]])


def test_longest_matching_rule_takes_precedence_on_edge_case_urls(spark, word_counts):
    long_path = "/" + "garden/" * 20_000
    cases = [
        (
            "https://A.Example.ORG/es/X?q=/",
            "a.example.org",
            "/es/X",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12#top",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://casino.com/fr/", "casino.com", "/fr/", "com/fr/", "allow"),
        ("http://bestcasino.com/fr", "bestcasino.com", "/fr", None, "block"),
        ("x://com/de/\n://org/", "com", "/de/\n://org/", "com/de/", "block"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://É.com:80/de/", "É.com:80", "/de/", None, "allow"),
        (f"http://{'x' * 500}{long_path}", "x" * 500, long_path, None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
    ]
    rows = [(None, case[0], "old") for case in cases]
    urls_df = with_conflicting_columns(
        frame(spark, "page_id bigint, url string, host string", rows)
    )
    weights_df = frame(
        spark, "part string, word string, weight double", [("host", "casino", 2.0)]
    )
    model = url_filter.UrlModel(-1.0, weights_df)
    words_df = url_filter.tokenize_urls(urls_df, word_counts)
    actual = url_filter.classify_urls(
        urls_df, words_df, model, queries.URL_RULES
    ).toArrow()
    assert_rows(actual.select(["url", "host", "path", "rule", "verdict"]), cases)
    assert set(collect_rows(actual.select(["address", "weight"]))) == {
        ("own address", "own weight")
    }


def test_classifies_unseen_hosts_by_their_words(spark, word_counts):
    host_labels = {
        "bestcasino": True,
        "pokerbonus": True,
        "bestgarden": False,
        "citynews": False,
    }
    unseen_hosts = ["casinobonus", "citygarden", "best", "city/casino"]
    rows = [
        (f"http://{host}", host_labels.get(host))
        for host in (*host_labels, *unseen_hosts)
    ]
    urls_df = frame(spark, "url string, blocked boolean", rows)
    words_df = url_filter.tokenize_urls(urls_df, word_counts)
    model = url_filter.fit_url_model(words_df, url_filter.labels_from_list(urls_df))
    result_df = url_filter.classify_urls(
        urls_df.where("blocked IS NULL"), words_df, model, {}
    )
    # A word seen once, in one class, is (1/5 + 1/10) / (1/10) = 3 times as likely in that class.
    verdicts = [("block", 0.9), ("allow", 0.1), ("allow", 0.5), ("allow", 0.25)]
    expected = [
        (f"http://{host}", *verdict) for host, verdict in zip(unseen_hosts, verdicts)
    ]
    assert_rows(result_df.select("url", "verdict", "block_probability"), expected)


def test_sample_hosts_without_matching_rule_are_blocked_by_keyword(spark, sample_dir):
    verdicts = queries.url_verdicts(spark, sample_dir).toPandas()
    assert len(verdicts) == queries.read_table(spark, sample_dir, "pages").count()
    by_rule = verdicts[verdicts.rule.notna()]
    by_model = verdicts[verdicts.rule.isna()]
    assert (by_rule.verdict == by_rule.rule.map(queries.URL_RULES)).all()
    has_blocked_keyword = by_model.host.str.contains(
        "|".join(url_filter.BLOCKED_HOST_KEYWORDS)
    )
    assert (
        has_blocked_keyword.any()
        and ((by_model.verdict == "block") == has_blocked_keyword).mean() >= 0.95
    )


def test_empty_input_returns_no_verdicts(spark):
    urls_df = frame(spark, "url string", [])
    word_counts_df = url_filter.boost_keyword_counts(
        segmentation.count_words(urls_df, "url"), ["casino"]
    )
    assert_rows(word_counts_df, [("casino", 1)])
    words_df = url_filter.tokenize_urls(urls_df, word_counts_df)
    model = url_filter.fit_url_model(
        words_df, url_filter.labels_from_keywords(words_df, ["casino"])
    )
    assert url_filter.classify_urls(
        urls_df, words_df, model, queries.URL_RULES
    ).isEmpty()
