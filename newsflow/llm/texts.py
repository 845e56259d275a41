"""Helpers for processing whole texts with NumPy on the executors, in size-bounded chunks."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8, sha2, unhex
from pyspark.sql.types import DataType

from newsflow.functions.values import ColumnOrName, as_column
from newsflow.llm.arrays import lengths_to_offsets

CHUNK_BYTES = 1024**2
# Added to each row's text size, so that chunks of empty texts are bounded too.
_ROW_OVERHEAD_BYTES = 64
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 3_000_000

TextFunction = Callable[[pa.Array], pa.Array]
BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def sanitize_text(text: ColumnOrName) -> Column:
    """Replace null with an empty string and invalid UTF-8 with the replacement character."""
    return make_valid_utf8(coalesce(as_column(text).cast("string"), lit("")))


def text_digest(text: ColumnOrName) -> Column:
    """Return the text's 32-byte SHA-256 digest, a join key that avoids shuffling the text."""
    return unhex(sha2(sanitize_text(text), 256))


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield consecutive row slices of at most `chunk_bytes` each, not counting the first row."""
    return chunk_by_size(
        pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES, chunk_bytes
    )


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes each sum to at most `limit`, plus their first item."""
    starts = np.flatnonzero(
        np.diff(np.cumsum(sizes, dtype=np.int64) // limit, prepend=-1)
    )
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their offsets in that buffer."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    if not offsets[-1]:
        return np.empty(0, np.uint8), offsets
    large_strings = texts.cast(pa.large_string())
    _, offsets_buffer, data_buffer = large_strings.buffers()
    start = np.frombuffer(offsets_buffer, np.int64, 1, 8 * large_strings.offset)[0]
    return np.frombuffer(data_buffer, np.uint8, offsets[-1], start), offsets


def map_texts(
    text: ColumnOrName,
    function_factory: Callable[[], TextFunction],
    result_type: DataType | str,
) -> Column:
    """Map each text to a value, using a function that `function_factory` creates once per task."""

    @arrow_udf(result_type)
    def map_texts_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = function_factory()
        for texts in batches:
            for chunk in iter_text_chunks(texts):
                yield function(texts[chunk])

    _set_default_batch_size(SparkSession.active())
    return map_texts_udf(sanitize_text(text))


def map_batches(
    rows: DataFrame, function: BatchFunction, schema: DataType | str
) -> DataFrame:
    """Apply `mapInArrow` with a default batch size suited to rows that contain whole texts."""
    _set_default_batch_size(rows.sparkSession)
    return rows.mapInArrow(function, schema)


def _set_default_batch_size(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size unless it is already set. Results are unaffected.

    A task holds several off-heap copies of a batch, which at Spark's default of 64 MB uses most
    of an executor's memory overhead.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
