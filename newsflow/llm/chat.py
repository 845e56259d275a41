"""Format conversations as training windows that fit a token budget.

Prefix sums of token counts select spans of whole turns. Each subsequent window repeats the system
turn and some recent history. Repeated turns are masked from the loss, so every assistant message
is a target exactly once. Turns are formatted as `<|im_start|>role\\ntext<|im_end|>\\n`.

Conversations are partitioned into sections of `section_turns` turn numbers, each with a copy of the
context turns it must repeat. This distributes even a single huge conversation across the cluster.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit, replace, struct
from pyspark.sql.pandas.types import from_arrow_schema

from newsflow.llm.arrays import lengths_to_offsets
from newsflow.llm.texts import iter_text_chunks, sanitize_text
from newsflow.llm.tokens import TextEncoder

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
SYSTEM, ASSISTANT = "system", "assistant"

_TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}", re.DOTALL
)
_WINDOW_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "section": pa.int64(),
        "window": pa.int64(),
        "text": pa.string(),
        "repeated_turns": pa.int32(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "input_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
        "over_budget": pa.bool_(),
    }
)
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_windows": pa.int64(),
    }
)
_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class ChatBudget:
    """Limits on the tokens per window and on the turns and tokens of history it may repeat."""

    max_tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    section_turns: int = 1024


class _Turn(NamedTuple):
    """An encoded turn: escaped role and text, token ids including markers, and a text token mask."""

    role: str
    text: str
    ids: np.ndarray
    is_text: np.ndarray
    is_borrowed: bool


def escape(text: Column) -> Column:
    r"""Double each backslash and replace `<|` with `<\|`, so text cannot contain a turn marker."""
    return replace(replace(text, lit("\\"), lit("\\\\")), lit("<|"), lit("<\\|"))


def unescape(text: str) -> str:
    """Reverse `escape`, as well as the escaping of newlines in a role."""
    return re.sub(r"\\(.)", lambda match: "\n" if match[1] == "n" else match[1], text)


def parse_window(text: str) -> list[tuple[str, str]]:
    """Return the unescaped role and text of every turn in a window."""
    return [
        (unescape(role), unescape(body)) for role, body in _TURN_PATTERN.findall(text)
    ]


def format_conversations(
    conversations: DataFrame, tokenizer: str, budget: ChatBudget = ChatBudget()
) -> DataFrame:
    """Pack (`conv_id`, `turn`, `role`, `text`) rows into windows numbered by `section` and `window`.

    Each window has its `text`, whose first `repeated_turns` turns are context, `loss_spans` as code
    point offsets, and `input_ids` with a `loss_mask`. Turns are never split: one that exceeds the
    budget together with the system turn gets its own window, flagged `over_budget`.

    Null texts and roles are treated as empty, a null `turn` sorts first, and null `conv_id`s form
    one conversation. Rows with the same turn number are all kept, ordered by role and text. Extra
    columns are ignored, and empty input produces no windows.
    """

    def build_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
        turns = _encode_turns(batches, TextEncoder(tokenizer))
        for (conv_id, section), group in groupby(turns, itemgetter(0)):
            for window_idx, window in enumerate(
                _build_section_windows(map(itemgetter(1), group), budget)
            ):
                yield {
                    "conv_id": conv_id,
                    "section": section,
                    "window": window_idx,
                    **window,
                }

    escaped_role = replace(escape(col("role")), lit("\n"), lit("\\n"))
    return (
        _split_into_sections(conversations, budget)
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", "section", "turn", "role", "text")
        .withColumns({"role": escaped_role, "text": escape(col("text"))})
        .withColumn("opening", concat(lit(TURN_START), "role", lit("\n")))
        .mapInArrow(
            lambda batches: _to_record_batches(build_windows(batches), _WINDOW_SCHEMA),
            from_arrow_schema(_WINDOW_SCHEMA),
        )
    )


def compute_conversation_digests(windows: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests per conversation, using only the formatted windows.

    `turns_sha256` hashes the role, a newline, the text and a newline for each non-repeated turn,
    and `loss_sha256` hashes all text in the loss spans, so both can be validated against the
    source. Hashing is inherently sequential, so windows are streamed one at a time.
    """

    def digest_conversations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[dict[str, Any]]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_text_chunks(batch["text"])
        )
        rows = (row for chunk in chunks for row in chunk.to_pylist())
        for conv_id, conv_windows in groupby(rows, itemgetter("conv_id")):
            yield {"conv_id": conv_id, **_compute_digests(conv_windows)}

    sorted_windows = (
        windows.repartition("conv_id")
        .sortWithinPartitions("conv_id", "section", "window")
        .select("conv_id", "text", "repeated_turns", "loss_spans")
    )
    return sorted_windows.mapInArrow(
        lambda batches: _to_record_batches(
            digest_conversations(batches), _DIGEST_SCHEMA
        ),
        from_arrow_schema(_DIGEST_SCHEMA),
    )


def plan_windows(
    token_counts: Sequence[int], start: int, system_idx: int | None, budget: ChatBudget
) -> Iterator[tuple[list[int], range]]:
    """Yield the indices of the repeated and new turns of each window, beginning at turn `start`."""
    offsets = lengths_to_offsets(token_counts)
    while start < len(token_counts):
        pinned = [system_idx] if system_idx is not None and system_idx < start else []
        available_tokens = budget.max_tokens - sum(token_counts[idx] for idx in pinned)
        history_budget = min(
            budget.history_tokens, available_tokens - token_counts[start]
        )
        earliest = max(start - budget.history_turns, system_idx + 1 if pinned else 0)
        history_start = min(
            max(earliest, offsets.searchsorted(offsets[start] - history_budget)), start
        )
        end = max(
            offsets.searchsorted(offsets[history_start] + available_tokens, "right")
            - 1,
            start + 1,
        )
        yield [*pinned, *range(history_start, start)], range(start, end)
        start = end


def _split_into_sections(conversations: DataFrame, budget: ChatBudget) -> DataFrame:
    """Assign turns to sections and copy in the context turns each needs from earlier sections."""
    turns = conversations.select(
        col("conv_id").cast("bigint"),
        col("turn").cast("bigint"),
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    ).withColumn("section", expr(f"greatest(turn DIV {budget.section_turns}, 0)"))
    is_system = col("role") == SYSTEM

    # Simple range predicates on `turn` let both scans skip files with only short conversations.
    turn = col("turn")
    tail_start = budget.section_turns - budget.history_turns
    is_section_tail = (turn >= tail_start) & (turn % budget.section_turns >= tail_start)
    history_turns = turns.where(is_section_tail & ~is_system).withColumn(
        "section", col("section") + 1
    )
    first_turn = F.min(struct("section", "turn", "role", "text")).alias("first")
    later_sections = turns.where(turn >= budget.section_turns).select(
        "conv_id", "section"
    )
    system_turns = (
        later_sections.distinct()
        .join(turns.where(is_system).groupBy("conv_id").agg(first_turn), "conv_id")
        .where("section > first.section")
        .select("conv_id", "first.turn", "first.role", "first.text", "section")
    )
    context_turns = history_turns.union(system_turns).withColumn(
        "is_borrowed", lit(True)
    )
    return turns.withColumn("is_borrowed", lit(False)).union(context_turns)


def _encode_turns(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder
) -> Iterator[tuple[tuple[int, int], _Turn]]:
    """Tokenize markers and text separately, so that no token crosses a loss mask boundary."""
    suffix_ids, _ = encoder.encode(pa.array([TURN_END]))
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_chunks(batch["text"])
    ):
        encoded_prefixes, encoded_texts = (
            np.split(ids, offsets[1:-1])
            for ids, offsets in (
                encoder.encode(chunk[name]) for name in ("opening", "text")
            )
        )
        for row, prefix_ids, text_ids in zip(
            chunk.to_pylist(), encoded_prefixes, encoded_texts
        ):
            ids = np.concatenate(
                [prefix_ids, text_ids, suffix_ids], dtype=np.int32, casting="unsafe"
            )
            is_text = np.zeros(len(ids), bool)
            is_text[len(prefix_ids) : len(prefix_ids) + len(text_ids)] = True
            turn = _Turn(row["role"], row["text"], ids, is_text, row["is_borrowed"])
            yield (row["conv_id"], row["section"]), turn


def _build_section_windows(
    section: Iterator[_Turn], budget: ChatBudget
) -> Iterator[dict[str, Any]]:
    """Yield a section's windows, buffering in bounded batches since turn numbers may repeat."""
    turns: list[_Turn] = []
    for batch in batched(section, 2 * budget.section_turns):
        start = len(turns) + sum(turn.is_borrowed for turn in batch)
        turns += batch
        system_idx = next(
            (idx for idx, turn in enumerate(turns) if turn.role == SYSTEM), None
        )
        for repeated, new in plan_windows(
            [len(turn.ids) for turn in turns], start, system_idx, budget
        ):
            yield _render_window(
                [turns[idx] for idx in (*repeated, *new)], len(repeated), budget
            )
        history_start = len(turns) - budget.history_turns
        turns = [
            turn
            for idx, turn in enumerate(turns)
            if idx == system_idx or idx >= history_start
        ]


def _render_window(
    turns: list[_Turn], num_repeated: int, budget: ChatBudget
) -> dict[str, Any]:
    text, spans, masks = "", [], []
    for idx, turn in enumerate(turns):
        is_target = turn.role == ASSISTANT and idx >= num_repeated
        text += f"{TURN_START}{turn.role}\n"
        if is_target:
            spans.append((len(text), len(text) + len(turn.text)))
        text += turn.text + TURN_END
        masks.append(turn.is_text & is_target)
    ids = np.concatenate([turn.ids for turn in turns])
    return {
        "text": text,
        "repeated_turns": num_repeated,
        "loss_spans": spans,
        "input_ids": ids,
        "loss_mask": np.concatenate(masks),
        "over_budget": len(ids) > budget.max_tokens,
    }


def _compute_digests(windows: Iterable[dict[str, Any]]) -> dict[str, Any]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars", "n_windows"], 0)
    for window in windows:
        for role, text in parse_window(window["text"])[window["repeated_turns"] :]:
            turns_hash.update(f"{role}\n{text}\n".encode())
            counts["n_turns"] += 1
        for span in window["loss_spans"]:
            target = unescape(window["text"][span["start"] : span["end"]])
            loss_hash.update(target.encode())
            counts["loss_chars"] += len(target)
        counts["formatted_chars"] += len(window["text"])
        counts["n_windows"] += 1
    return {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **counts,
    }


def _to_record_batches(
    rows: Iterator[dict[str, Any]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in batched(rows, _ROWS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(batch), schema)
