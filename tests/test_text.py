"""Tests for text normalization, tokenization and mention extraction.

All inputs, including the malformed ones, are synthetic.
"""

import random
import unicodedata
from itertools import groupby

import pytest
from pyspark.sql.functions import element_at, lower

from newsflow.functions.identity import hash_columns, outlet
from newsflow.functions.mentions import extract_commodities, extract_tickers
from newsflow.functions.text import (
    normalize_text,
    split_sentences,
    tokens,
    extract_bigrams,
)
from tests.compare import collect_rows
from tests.made_up import frame


@pytest.fixture
def check(spark):
    def assert_outputs(column_fn, cases):
        texts_df = frame(spark, "text string", [(text,) for text in cases])
        assert dict(collect_rows(texts_df.select("text", column_fn("text")))) == cases

    return assert_outputs


def get_stable_unicode_chars():
    """Yield characters whose category is stable across the Unicode versions a JVM might use."""
    for character in map(
        chr, [*range(0xD800), *range(0xE000, 0x10500), 0x1D7CE, 0x20000]
    ):
        if (
            "Cn"
            != unicodedata.category(character)
            == unicodedata.ucd_3_2_0.category(character)
        ):
            yield character


def strip_tags(text):
    output_chars, pos = [], 0
    while pos < len(text):
        tag_end = text.find(">", pos)
        if text[pos] == "<" and tag_end > 0 and "\n" not in text[pos:tag_end]:
            pos = tag_end
        else:
            output_chars.append(text[pos])
        pos += 1
    return "".join(output_chars)


def test_normalize_text_strips_tags_and_collapses_whitespace(check):
    check(
        normalize_text,
        {
            None: "",
            " <b>hi</b>  x ": "hi x",
            "a<br\nx>b": "a<br x>b",
            "a<br\rx>b": "ab",
            "1 < 2 and 3 > 2": "1 2",
            "<<b>i>": "i>",
            "&amp; <script>run()</script>": "&amp; run()",
            "a 　b​c\x1f": "a b​c",
        },
    )


def test_normalize_text_matches_reference_implementation_on_random_input(check):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("<<>>  \n\r aé$\\", k=rng.randrange(14)))
        for _ in range(5000)
    ]
    check(normalize_text, {text: " ".join(strip_tags(text).split()) for text in texts})


def test_whitespace_and_word_character_classes_match_python(spark):
    texts = [(f"AB{character}CD",) for character in get_stable_unicode_chars()]
    texts_df = frame(spark, "text string", texts).repartition(4)
    result_df = texts_df.select(
        "text", *(fn("text") for fn in (normalize_text, lower, tokens, extract_tickers))
    )

    def split_words(text):
        runs = groupby(
            text, key=lambda character: character.isalnum() or character == "_"
        )
        return ["".join(run) for is_word, run in runs if is_word]

    for text, normalized, lowercased, actual_tokens, tickers in collect_rows(result_df):
        assert normalized == " ".join(text.split())
        assert actual_tokens == split_words(lowercased)
        assert tickers == [
            w for w in split_words(text) if w.isascii() and w.isalpha() and w.isupper()
        ]


def test_long_texts_are_processed_without_truncation(check):
    fillers = ["<" * 200_000, "é" * 200_000, "aé " * 100_000]
    check(
        normalize_text,
        {f"{filler}\n<b>end": f"{filler.strip()} end" for filler in fillers},
    )
    check(
        lambda text: element_at(tokens(text), -1), {f"{f} End": "end" for f in fillers}
    )
    check(extract_tickers, {f"{filler} END": ["END"] for filler in fillers})


def test_extract_commodities_returns_substring_matches_in_keyword_order(check):
    check(
        extract_commodities,
        {
            "": [],
            "Crude OIL turmoil": ["oil", "crude"],
            "natural gas golden": ["gold", "natural gas"],
            "natural  gas": [],
        },
    )
    check(
        lambda text: extract_commodities(text, ["Zinc", "tin", "zinc"]),
        {"TIN zinc": ["zinc", "tin"]},
    )


def test_extract_tickers_matches_whole_words_of_two_to_five_uppercase_letters(check):
    check(
        extract_tickers,
        {
            "THE QZX QAAB QZX TOOLONG A": ["QAAB", "QZX"],
            "$QZX <IMG>": ["IMG", "QZX"],
            "QZXé _QZX QZX1 qzx": [],
        },
    )


def test_sentence_splitting_and_bigram_extraction(check):
    check(
        split_sentences,
        {"Up 1.5%. Why? No idea!": ["Up 1.5%.", "Why?", "No idea!"], "": [""]},
    )
    check(
        extract_bigrams,
        {"Gold, up: again": ["gold up", "up again"], "Gold": [], "": []},
    )


def test_outlet_extracts_host_from_http_url(spark):
    expected_hosts = {
        "HTTPS://WWW.News.example:80/a": "news.example",
        "http://www.www.example?x": "www.example",
        "news.example/a": None,
        "https:///a": None,
        None: None,
    }
    urls_df = frame(spark, "url string", [(url,) for url in expected_hosts])
    assert dict(collect_rows(urls_df.select("url", outlet()))) == expected_hosts


def test_hash_columns_distinguishes_nulls_empty_strings_and_column_positions(spark):
    pairs = [
        (None, None),
        ("", None),
        (None, ""),
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
    ]
    hashes_df = frame(spark, "x string, y string", pairs * 2).select(
        hash_columns(["x", "y"])
    )
    assert len(set(collect_rows(hashes_df))) == len(pairs)
