"""Tests that token files round-trip exactly, whether read with Spark or memory-mapped."""

import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from newsflow.llm import queries
from newsflow.llm.token_files import read_token_files, write_token_files
from newsflow.llm.tokens import read_tokenizer
from tests.compare import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose


def test_sample_documents_round_trip_in_order(spark, sample_dir, sample_documents):
    hf_tokenizer = Tokenizer.from_str(read_tokenizer(queries.FILE_TOKENIZER))
    encodings = hf_tokenizer.encode_batch(
        list(sample_documents.text), add_special_tokens=False
    )
    token_ids = [np.array([*encoding.ids, 1], "<u4") for encoding in encodings]
    start_offsets = np.cumsum([0, *map(len, token_ids)]).tolist()
    expected = zip(
        sample_documents.index,
        start_offsets,
        map(len, token_ids),
        map(zlib.crc32, token_ids),
    )
    assert_rows(queries.token_file_contents(spark, sample_dir), expected)


def test_shards_can_be_memory_mapped_without_spark(
    spark, tokenizer, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    output_dir = tmp_path / "a corpus"
    rows = [(n, prose(n)) for n in range(60)]
    write_token_files(
        documents(spark, rows[::-1]), str(output_dir), tokenizer, 0, shard_tokens=2000
    )

    manifest = pd.read_parquet(output_dir / "manifest").sort_values("base")
    assert len(manifest) > 8 and set(manifest.token_type) == {"<u2"}
    assert (manifest.base + manifest.n_tokens == manifest.n_tokens.cumsum()).all()
    hf_tokenizer = Tokenizer.from_str(tokenizer)
    actual = []
    for shard_name in manifest.name:
        tokens, offsets, doc_ids = (
            np.memmap(output_dir / "shards" / f"{shard_name}.{extension}", dtype, "r")
            for extension, dtype in [
                ("tokens", "<u2"),
                ("offsets", "<u8"),
                ("doc_ids", "<i8"),
            ]
        )
        texts = [
            hf_tokenizer.decode(ids[:-1].tolist())
            for ids in np.split(tokens, offsets[1:-1])
        ]
        actual += zip(doc_ids, texts)
    assert actual == rows


def test_edge_case_documents_round_trip_despite_orphaned_shard(
    spark, odd_documents, tokenizer, tmp_path
):
    write_token_files(odd_documents, str(tmp_path), tokenizer, end_id=2**20)
    # Simulate the partial file that a task leaves behind when its executor is lost.
    (tmp_path / "shards" / "lost.tokens").write_bytes(b"half")
    actual = read_token_files(spark, str(tmp_path)).toArrow().sort_by("start")

    assert actual["doc_id"].to_pylist() == [
        None,
        None,
        -9,
        1,
        2,
        3,
        4,
        5,
        6,
        6,
        7,
        8,
        8,
    ]
    assert actual["start"].to_pylist() == [0, *np.cumsum(actual["n_tokens"])[:-1]]
    encode = Tokenizer.from_str(tokenizer).encode
    expected = [
        (n, np.array([*encode(text or "").ids, 2**20], "<u4").tobytes())
        for n, text in EDGE_CASE_TEXTS
    ]
    assert_rows(actual.select(["doc_id", "ids"]), expected)


def test_empty_corpus_is_readable_and_not_overwritten(
    spark, no_documents, tokenizer, tmp_path
):
    write_token_files(no_documents, str(tmp_path), tokenizer, 0)
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(documents(spark, [(1, "late")]), str(tmp_path), tokenizer, 0)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
