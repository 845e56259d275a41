"""Read and write token ids as flat binary files that a training job can memory-map.

A corpus is a directory of shards in ascending `doc_id` order. All numbers are little-endian:

- `shards/<name>.tokens`: token ids, as uint16 if the vocabulary fits and uint32 otherwise.
- `shards/<name>.offsets`: each document's start offset, then the final end offset, in 64 bits.
- `shards/<name>.doc_ids`: document ids, as signed 64-bit integers.
- `manifest`: a Parquet table with one row per shard. `base` counts the tokens in earlier shards.

Each task attempt writes to unique file names, and only the attempt that Spark commits is recorded
in the manifest. Failed and speculative tasks therefore leave only unreferenced files behind.
"""

import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import Any

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64
from tokenizers import Tokenizer

from newsflow.llm.arrays import to_binary_array
from newsflow.llm.texts import (
    iter_text_chunks,
    map_batches,
    chunk_by_size,
    sanitize_text,
)
from newsflow.llm.tokens import ENCODING_CHUNK_BYTES, ID_TYPE, TextEncoder
from newsflow.sources.folders import Folder

SHARD_TOKENS = 2**28

_SHARD_METADATA_SCHEMA = (
    "task int, part int, name string, token_type string,"
    " n_documents bigint, n_null_ids bigint, n_tokens bigint"
)
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_TOKENS_PER_READ = 2**20

_EncodedBatch = tuple[pa.RecordBatch, np.ndarray, np.ndarray]


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenise each row's full `text`, append `end_id`, and write a new corpus to `path`.

    A null or empty text is encoded as just `end_id`. Null ids sort first, ties are broken by a
    hash of the text, and duplicate rows are preserved. Extra columns are ignored. Empty input
    produces a corpus with no shards. A shard is closed once it reaches about `shard_tokens`
    tokens. The write fails if `path` already contains a corpus.
    """
    corpus = Folder(documents.sparkSession, path)
    shards_uri = (corpus / "shards").uri()
    max_token_id = max(end_id, *Tokenizer.from_str(tokenizer).get_vocab().values())
    token_type = "<u2" if max_token_id < 2**16 else "<u4"

    def encode_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple[int, int], _EncodedBatch]]:
        encoder, num_tokens = TextEncoder(tokenizer), 0
        for batch in batches:
            partition_id = batch["task"][0].as_py()
            for chunk in iter_text_chunks(
                batch["text"], min(ENCODING_CHUNK_BYTES, shard_tokens)
            ):
                ids, offsets = encoder.encode(batch["text"][chunk], end_id)
                yield (partition_id, num_tokens // shard_tokens), (
                    batch[chunk],
                    ids,
                    offsets,
                )
                num_tokens += len(ids)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_key, group in groupby(encode_batches(batches), lambda pair: pair[0]):
            shard = _write_shard(
                shards_uri, token_type, (encoded for _, encoded in group)
            )
            partition_id, shard_index = np.array(shard_key, np.int32)
            yield pa.RecordBatch.from_pylist(
                [{"task": partition_id, "part": shard_index, **shard}]
            )

    sort_keys = ["doc_id", xxhash64("text")]
    shard_metadata = (
        documents.select(
            col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("task", spark_partition_id())
        .transform(map_batches, write_shards, _SHARD_METADATA_SCHEMA)
    )
    # The unpartitioned window is safe because there is one row per shard, not per document.
    running_total = F.sum("n_tokens").over(Window.orderBy("task", "part"))
    manifest = shard_metadata.withColumn("base", running_total - col("n_tokens")).drop(
        "task", "part"
    )
    manifest.write.parquet((corpus / "manifest").path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a corpus as one row per document, with `doc_id`, `start`, `n_tokens` and `ids`.

    `start` is the token offset within the whole corpus, and `ids` holds little-endian unsigned
    32-bit integers. Files on a mounted file system are memory-mapped; files in an object store
    are fetched with range reads.
    """
    corpus = Folder(spark, path)
    shards_uri = (corpus / "shards").uri()
    manifest = spark.read.parquet((corpus / "manifest").path)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(shards_uri, shard)

    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_shards, _DOCUMENT_SCHEMA
    )


def _write_shard(
    uri: str, token_type: str, encoded_batches: Iterable[_EncodedBatch]
) -> dict[str, Any]:
    filesystem, folder = _resolve_filesystem(uri)
    filesystem.create_dir(folder)
    name = uuid.uuid4().hex
    num_documents = 0
    num_null_ids = 0
    num_tokens = 0
    with (
        filesystem.open_output_stream(f"{folder}/{name}.tokens") as token_file,
        filesystem.open_output_stream(f"{folder}/{name}.offsets") as offset_file,
        filesystem.open_output_stream(f"{folder}/{name}.doc_ids") as id_file,
    ):
        for batch, ids, offsets in encoded_batches:
            token_file.write(ids.astype(token_type))
            offset_file.write((num_tokens + offsets[:-1]).astype("<u8"))
            id_file.write(batch["doc_id"].fill_null(0).to_numpy().astype("<i8"))
            num_documents += batch.num_rows
            num_null_ids += batch["doc_id"].null_count
            num_tokens += len(ids)
        offset_file.write(np.array([num_tokens], "<u8"))
    return {
        "name": name,
        "token_type": token_type,
        "n_documents": num_documents,
        "n_null_ids": num_null_ids,
        "n_tokens": num_tokens,
    }


def _read_shard(uri: str, shard: dict[str, Any]) -> Iterator[pa.RecordBatch]:
    filesystem, folder = _resolve_filesystem(uri)
    open_file = (
        pa.memory_map
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file
    )
    token_type = np.dtype(shard["token_type"])
    with (
        open_file(f"{folder}/{shard['name']}.tokens") as token_file,
        open_file(f"{folder}/{shard['name']}.offsets") as offset_file,
        open_file(f"{folder}/{shard['name']}.doc_ids") as id_file,
    ):
        offsets = np.frombuffer(offset_file.read_buffer(), "<i8")
        is_null = np.arange(shard["n_documents"]) < shard["n_null_ids"]
        doc_ids = pa.array(np.frombuffer(id_file.read(), "<i8"), mask=is_null)
        for chunk in chunk_by_size(np.diff(offsets), _TOKENS_PER_READ):
            bounds = offsets[chunk.start : chunk.stop + 1]
            num_bytes = int(bounds[-1] - bounds[0]) * token_type.itemsize
            ids = np.frombuffer(token_file.read_buffer(num_bytes), token_type)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[chunk],
                    "start": shard["base"] + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": to_binary_array(ids.astype(ID_TYPE), bounds - bounds[0]),
                }
            )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop URI, mapping `s3a` to Arrow's `s3`."""
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)
