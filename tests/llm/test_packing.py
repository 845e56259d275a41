"""Tests that sequence packing round-trips every document's token IDs exactly."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from newsflow.llm import packing, queries
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS


def assert_sequences_are_gapless(pieces, max_length):
    sorted_pieces = pieces.sort_values("offset")
    end_offsets = sorted_pieces.groupby("sequence_id").length.cumsum()
    assert (
        sorted_pieces.offset + sorted_pieces.length == end_offsets
    ).all() and end_offsets.max() <= max_length
    assert pieces.sequence_id.max() + 1 == pieces.sequence_id.nunique()


def test_assigns_each_piece_to_the_shortest_sequence():
    patterns = packing.shortest_pack_first({8: 1, 6: 3, 3: 2, 2: 1, 10: 5}, 10)
    assert patterns == [((10,), 5), ((8,), 1), ((6, 3), 2), ((6, 2), 1)]


def test_packs_short_pieces_of_equal_length_together():
    patterns = packing.shortest_pack_first({3: 10**12 + 1}, 10)
    assert patterns == [((3, 3, 3), 10**12 // 3), ((3, 3), 1)]


def test_covers_all_pieces_with_bounded_pattern_count():
    rng = random.Random(0)
    histogram = {length: rng.randrange(10**9 // length) + 1 for length in range(1, 257)}
    patterns = packing.shortest_pack_first(histogram, 256)
    packed_counts = Counter()
    for lengths, num_sequences in patterns:
        assert sum(lengths) <= 256
        packed_counts.update(
            {
                length: count * num_sequences
                for length, count in Counter(lengths).items()
            }
        )
    assert packed_counts == histogram and len(patterns) <= 3 * 256


def test_rejects_piece_longer_than_max_length():
    with pytest.raises(ValueError, match="11 tokens"):
        packing.shortest_pack_first({11: 1}, 10)


def test_sample_pieces_cover_their_documents_exactly(
    spark, sample_dir, sample_documents, tokenizer
):
    pieces = queries.packed_pieces(spark, sample_dir).toPandas().sort_values("start")
    encodings = Tokenizer.from_str(tokenizer).encode_batch(list(sample_documents.text))
    assert pieces.doc_id.nunique() == len(encodings)
    for (_, doc_pieces), encoding in zip(pieces.groupby("doc_id"), encodings):
        chunks = np.split(np.array([*encoding.ids, 0], "<u4"), doc_pieces.start)[1:]
        assert doc_pieces.length.tolist() == [len(chunk) for chunk in chunks]
        assert doc_pieces.ids_crc32.tolist() == [zlib.crc32(chunk) for chunk in chunks]
        assert (
            set(doc_pieces.doc_tokens)
            == {doc_pieces.length.sum()}
            == {len(encoding.ids) + 1}
        )
    assert_sequences_are_gapless(pieces, 1024)
    assert pieces.length.sum() > 0.99 * 1024 * pieces.sequence_id.nunique()


def test_edge_case_documents_round_trip_through_sequences(odd_documents, tokenizer):
    packed_df = packing.pack_pieces(
        packing.split_documents(odd_documents, tokenizer, 128, 9), 128
    )
    assert_sequences_are_gapless(packed_df.drop("ids").toPandas(), 128)

    actual = Counter()
    for sequence in packing.assemble_sequences(packed_df, 128, pad_id=70_000).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert ids[sequence.n_tokens :] == [70_000] * (128 - sequence.n_tokens)
        for offset, length, doc_id, start in sequence.pieces:
            actual[doc_id, start, tuple(ids[offset : offset + length])] += 1
    hf_tokenizer = Tokenizer.from_str(tokenizer)
    encoded_docs = [
        (doc_id, (*hf_tokenizer.encode(text or "").ids, 9))
        for doc_id, text in EDGE_CASE_TEXTS
    ]
    expected = [
        (doc_id, i, ids[i : i + 128])
        for doc_id, ids in encoded_docs
        for i in range(0, len(ids), 128)
    ]
    assert actual == Counter(expected)


def test_packing_is_independent_of_partitioning_and_preserves_other_columns(
    spark, configure
):
    columns = [
        "id AS rank",
        "if(id % 3 = 0, id % 16 + 1, 5) AS length",
        "'old' AS offset",
    ]
    pieces_df = spark.range(600).selectExpr(*columns)
    baseline = packing.pack_pieces(pieces_df, 16).toArrow()
    assert baseline.column_names == ["rank", "length", "sequence_id", "offset"]
    assert_sequences_are_gapless(baseline.to_pandas(), 16)
    configure("spark.sql.shuffle.partitions", "7")
    assert_rows(
        packing.pack_pieces(pieces_df.repartition(5), 16), collect_rows(baseline)
    )


def test_empty_input_returns_no_pieces(no_documents, tokenizer):
    assert packing.pack_pieces(
        packing.split_documents(no_documents, tokenizer, 8, 0), 8
    ).isEmpty()
