"""Tests for word hashing, token encoding and sampling. The random texts are synthetic."""

import json
import random
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from newsflow.llm import tokens
from newsflow.llm.minimise import minimise
from newsflow.llm.sampling import sample_labelled_texts
from newsflow.llm.texts import iter_text_chunks, map_batches, map_texts
from newsflow.llm.words import WordHasher
from tests.compare import assert_rows
from tests.llm.corpus import VERY_LONG_TEXT

EDGE_CASE_CHARS = [*"aAstİΣςéßя'’ \n\n  \t\r.,1²<|≠\u0301\xa0\x85\u3000\x1c\x00中😀×"]
EDGE_CASE_CHARS += ["'re", "<|endoftext|>"]


def assert_encoding_matches_library(tokenizer_json, texts):
    encoder = tokens.TextEncoder(tokenizer_json)
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    for batch in (texts[::2], texts):
        ids, offsets = encoder.encode(pa.array(["skipped", *batch])[1:], end_id=7)
        expected = reference_tokenizer.encode_batch(batch, add_special_tokens=False)
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
            [*e.ids, 7] for e in expected
        ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_fragment_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_FRAGMENTS", 500)
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(EDGE_CASE_CHARS, k=rng.randrange(12)))
        for _ in range(20_000)
    ]
    assert_encoding_matches_library(tokens.read_tokenizer(name), texts)
    assert_encoding_matches_library(tokens.read_tokenizer(name), ["", "a"])


def test_context_sensitive_tokenizer_falls_back_to_full_text_encoding(tokenizer):
    tokenizer_config = json.loads(tokenizer)
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    assert_encoding_matches_library(
        json.dumps(tokenizer_config), ["one, two.\nThree", "word", ""]
    )


def test_word_hashes_are_consistent_and_collision_free_across_slices():
    texts = ["", "Été, ÉTÉ—été! a_b 12", VERY_LONG_TEXT, "?"]
    hashes, offsets = WordHasher()(pa.array(texts), lambda forms: forms[0])
    words_by_text = [re.findall(r"[^\W_]+", text.lower()) for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, words_by_text))
    all_words = [word for words in words_by_text for word in words]
    assert len(set(zip(all_words, hashes))) == len(set(all_words)) == len(set(hashes))


def test_shared_prefixes_and_suffixes_have_equal_hashes():
    texts = pa.array(["walking walked talking", "日本", "x" * 70_000])
    hashes, offsets = WordHasher(prefixes=[4], suffixes=[3])(texts, np.transpose)
    assert (hashes[0] == hashes[1:3]).tolist() == [
        [False, True, False],
        [False, False, True],
    ]
    assert offsets.tolist() == [0, 3, 5, 7]


def test_chunks_cover_all_rows_with_bounded_size():
    texts = pa.array(["x" * size for size in (0, 5000, 10, 900, 900, 0, 300)])
    chunks = [
        texts[row_slice].to_pylist() for row_slice in iter_text_chunks(texts, 1000)
    ]
    assert [text for chunk in chunks for text in chunk] == texts.to_pylist()
    assert all(len("".join(chunk[1:])) <= 1000 for chunk in chunks)


def test_map_texts_replaces_invalid_utf8(spark):
    malformed_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    identity_col = map_texts(
        "text", lambda: lambda texts: pa.array(texts.to_pylist()), "string"
    )
    assert_rows(malformed_df.select(identity_col), [("a\ufffdb",)])


def test_map_batches_uses_small_batches_unless_size_is_configured(spark, configure):
    def count_batches():
        texts_df = spark.range(0, 200, 1, 1).selectExpr("lpad(id, 100000) AS text")
        return map_batches(
            texts_df, lambda batches: (batch[:1] for batch in batches), texts_df.schema
        ).count()

    assert count_batches() > 5
    configure("spark.sql.execution.arrow.maxBytesPerBatch", "64m")
    assert count_batches() == 1


def test_sample_respects_limits_and_favors_minority_label(spark):
    df = spark.range(3000).selectExpr(
        "id AS doc_id", "lpad(id, 10) AS text", "id < 60 AS label"
    )
    sample = sample_labelled_texts(df, df, max_rows=200, max_bytes=10**6)
    assert (sample.labels, sample.population.tolist()) == ([False, True], [2940, 60])
    assert sample.classes.sum() == 60 and 120 < len(sample.texts) <= 200

    repartitioned_df = df.repartition(3, col("text"))
    assert (
        sample_labelled_texts(
            repartitioned_df, repartitioned_df, 200, max_bytes=505
        ).texts
        == sample.texts[:50]
    )


@pytest.mark.parametrize(
    "max_rows, max_bytes", [(6000, 10**6), (300, 10**6), (6000, 3000)]
)
def test_sample_includes_every_label_at_high_cardinality(spark, max_rows, max_bytes):
    df = spark.range(3000).selectExpr(
        "id doc_id", "lpad(id, 10) text", "id % 300 label"
    )
    sample = sample_labelled_texts(df, df, max_rows, max_bytes)
    assert sample.labels == sorted(set(sample.classes)) == list(range(300))
    assert len(sample.texts) <= min(max_rows, max_bytes // 10)


def test_sample_raises_when_label_count_exceeds_max_rows(spark):
    df = spark.range(11).selectExpr(
        "id AS doc_id", "lpad(id, 10) AS text", "id AS label"
    )
    with pytest.raises(ValueError, match="more labels"):
        sample_labelled_texts(df, df, max_rows=10, max_bytes=10**6)


def test_minimise_converges_on_rosenbrock_function():
    def rosenbrock(point):
        x, y = point
        gradient = [2 * (x - 1) - 400 * x * (y - x**2), 200 * (y - x**2)]
        return (1 - x) ** 2 + 100 * (y - x**2) ** 2, np.array(gradient)

    assert minimise(rosenbrock, np.array([-1.2, 1.0]), 200) == pytest.approx(
        [1, 1], abs=1e-3
    )
