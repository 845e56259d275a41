"""Pack tokenised documents into training sequences by shortest-pack-first (Krell et al., 2021).

Documents are split into pieces no longer than a sequence. The packing plan is computed from the
length histogram alone, whose size is independent of the corpus, and consists of a few thousand
patterns with counts. Each piece is assigned a slot by its rank among pieces of the same length.
"""

import heapq
from collections.abc import Iterator, Mapping
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    floor,
    get,
    lit,
    row_number,
    rpad,
    sort_array,
    struct,
    transform,
)

from newsflow.functions.values import constant
from newsflow.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from newsflow.llm.sampling import draw
from newsflow.llm.texts import iter_text_chunks, map_batches, sanitize_text
from newsflow.llm.tokens import ENCODING_CHUNK_BYTES, ID_TYPE, TextEncoder
from newsflow.operators.joins import prepare_lookup_table, get_salt_count
from newsflow.workspace import materialize_as_table

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)
_SLICES_PER_PARTITION = 8


class PackingPattern(NamedTuple):
    """A combination of piece lengths, longest first, and the number of sequences that use it."""

    lengths: tuple[int, ...]
    sequences: int


def split_documents(
    documents: DataFrame, tokenizer: str, max_length: int, end_id: int
) -> DataFrame:
    """Tokenise each document, append `end_id`, and split it into pieces of up to `max_length`.

    Only a document's last piece can be shorter. Each piece has `doc_id`, `start`, `length`, the
    document's `doc_tokens`, and `ids` as little-endian unsigned 32-bit integers. A null or empty
    text yields one piece containing `end_id`. Rows with a null `doc_id` and duplicate rows are
    processed normally, and extra columns are ignored. Empty input yields no pieces.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer)
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"], ENCODING_CHUNK_BYTES):
                ids, offsets = encoder.encode(batch["text"][chunk], end_id)
                doc_lengths = np.diff(offsets)
                piece_counts = -(-doc_lengths // max_length)
                doc_indices = lengths_to_segment_ids(piece_counts)
                starts = concat_ranges(0, piece_counts) * max_length
                lengths = np.minimum(doc_lengths[doc_indices] - starts, max_length)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk].take(doc_indices),
                        "start": starts,
                        "length": lengths,
                        "doc_tokens": doc_lengths[doc_indices],
                        "ids": to_binary_array(ids, lengths_to_offsets(lengths)),
                    }
                )

    texts = documents.select(
        col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    return map_batches(texts, split_batches, _PIECE_SCHEMA)


def shortest_pack_first(
    histogram: Mapping[int, int], max_length: int
) -> list[PackingPattern]:
    """Compute packing patterns that hold `histogram[length]` pieces of each length.

    Lengths are processed in descending order. Each piece goes into the shortest sequence, and
    sequences that share a pattern are updated in bulk. Pieces that fit in no existing sequence
    start new ones, each filled with as many pieces of that length as possible.
    """
    heap: list[tuple[int, PackingPattern]] = []

    def push_pattern(lengths: tuple[int, ...], num_sequences: int) -> None:
        if lengths and num_sequences:
            heapq.heappush(heap, (sum(lengths), PackingPattern(lengths, num_sequences)))

    for length, remaining in sorted(histogram.items(), reverse=True):
        if not 0 < length <= max_length:
            raise ValueError(
                f"a piece of {length} tokens can't be packed into {max_length}"
            )
        while remaining and heap and heap[0][0] + length <= max_length:
            _, shortest = heapq.heappop(heap)
            num_placed = min(remaining, shortest.sequences)
            push_pattern((*shortest.lengths, length), num_placed)
            push_pattern(shortest.lengths, shortest.sequences - num_placed)
            remaining -= num_placed
        num_full, remainder = divmod(remaining, max_length // length)
        push_pattern((length,) * (max_length // length), num_full)
        push_pattern((length,) * remainder, 1)
    return sorted((pattern for _, pattern in heap), reverse=True)


def pack_pieces(pieces: DataFrame, max_length: int) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`, replacing those columns if present.

    Only `length` is interpreted. Sequences are numbered from 0 and have no gaps. Pieces of equal
    length are ranked by a hash of their columns, so the result doesn't depend on partitioning.
    """
    pieces = materialize_as_table(pieces.drop("sequence_id", "offset"))
    histogram = dict(pieces.groupBy("length").count().collect())
    slots = np.array(
        list(_assign_slots(shortest_pack_first(histogram, max_length))), np.int64
    )
    slots = pa.table(
        list(slots.reshape(-1, len(_SLOT_COLUMNS)).T), names=list(_SLOT_COLUMNS)
    )
    return (
        _rank_within_length(pieces, histogram, max_length)
        .join(broadcast(pieces.sparkSession.createDataFrame(slots)), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "piece.*",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS `offset`",
        )
    )


def assemble_sequences(
    packed_pieces: DataFrame, max_length: int, pad_id: int
) -> DataFrame:
    """Build one row per sequence, with `ids` padded to `max_length`, `n_tokens` and `pieces`.

    The piece offsets mark the boundaries at which the attention mask should reset.
    """
    piece = struct("offset", "length", "doc_id", "start", "ids")
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(piece)).alias("pieces"),
    )
    ids = aggregate("pieces", lit(b""), lambda acc, x: concat(acc, x["ids"]))
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    return sequences.select(
        "sequence_id",
        rpad(ids, max_length * ID_TYPE.itemsize, padding).alias("ids"),
        "n_tokens",
        transform("pieces", lambda x: x.dropFields("ids")).alias("pieces"),
    )


def _assign_slots(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range for each pattern and length. Each length adds at most three patterns."""
    next_rank: dict[int, int] = {}
    first_sequence = 0
    for pattern in patterns:
        offset = 0
        for length, group in groupby(pattern.lengths):
            per_sequence = len(list(group))
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + per_sequence * pattern.sequences
            yield length, first_rank, next_rank[
                length
            ], per_sequence, first_sequence, offset
            offset += per_sequence * length
        first_sequence += pattern.sequences


def _rank_within_length(
    pieces: DataFrame, histogram: Mapping[int, int], max_length: int
) -> DataFrame:
    """Return each `piece` with its `length` and zero-based `rank` among pieces of that length.

    Lengths can be heavily skewed, so each length's hash range is split into a number of slices
    proportional to its count. Slices are ranked independently, then offset by the cumulative
    count of the preceding slices.
    """
    total_pieces = sum(histogram.values()) or 1
    total_slices = _SLICES_PER_PARTITION * get_salt_count(pieces)
    slice_counts = [
        1 + histogram.get(length, 0) * total_slices // total_pieces
        for length in range(max_length + 1)
    ]
    num_slices = get(constant(slice_counts, "array<int>"), col("length").cast("int"))
    hashed = pieces.select(struct("*").alias("piece"), "length").withColumn(
        "draw", draw("piece")
    )
    sliced = hashed.withColumn("slice", floor(col("draw") * num_slices))

    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("slice"))
    slice_offsets = (
        sliced.groupBy("length", "slice")
        .count()
        .withColumn("base", running_count - col("count"))
    )
    local_rank = (
        row_number().over(Window.partitionBy("length", "slice").orderBy("draw")) - 1
    )
    ranked = sliced.withColumn("place", local_rank).join(
        prepare_lookup_table(slice_offsets), ["length", "slice"]
    )
    return ranked.select("piece", "length", (col("base") + col("place")).alias("rank"))
