"""Round-trip tests for chat windowing. All handwritten turns and injected markers are synthetic."""

import random
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from newsflow.llm import chat, queries
from tests.compare import assert_rows
from tests.llm.corpus import VERY_LONG_TEXT, prose, with_conflicting_columns
from tests.made_up import frame

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
DIGEST_COLUMNS = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"]


def reference_digests(conv_id, turns):
    full_text = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    loss_text = "".join(text or "" for role, text in turns if role == "assistant")
    full_digest, loss_digest = (
        sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
    )
    return conv_id, len(turns), full_digest, len(loss_text), loss_digest


def test_plan_windows_keeps_system_turn_and_history_within_budget():
    budget = chat.ChatBudget(max_tokens=10, history_turns=2, history_tokens=4)
    spans = chat.plan_windows([2, 3, 3, 1, 3, 3, 20, 8, 1], 0, 0, budget)
    assert [(repeated, list(new)) for repeated, new in spans] == [
        ([], [0, 1, 2, 3]),
        ([0, 2, 3], [4]),
        ([0, 3, 4], [5]),
        ([0], [6]),
        ([0], [7]),
        ([0], [8]),
    ]


@pytest.mark.parametrize("section_turns", [1024, 10])
def test_windows_fit_budget_and_train_on_each_assistant_turn_once(
    spark, tokenizer, section_turns
):
    roles = ["system", *["user", "assistant"] * 29, "user"]
    turns = [(role, f"{n} {prose(n, 1 + n % 7)}") for n, role in enumerate(roles)]
    turns_df = frame(
        spark, TURNS_SCHEMA, [(1, n, *turn) for n, turn in enumerate(turns)][::-1]
    )
    budget = chat.ChatBudget(
        200, history_turns=2, history_tokens=99, section_turns=section_turns
    )
    windows_df = chat.format_conversations(turns_df, tokenizer, budget).orderBy(
        "section", "window"
    )

    reference_tokenizer = Tokenizer.from_str(tokenizer)
    seen_turns = []
    loss_text = ""
    for window in windows_df.collect():
        parsed_turns = chat.parse_window(window.text)
        assert parsed_turns[: window.repeated_turns] == seen_turns[:1] + seen_turns[-2:]
        assert len(window.input_ids) <= 200 and not window.over_budget
        assert reference_tokenizer.decode(window.input_ids) == window.text
        window_loss_text = reference_tokenizer.decode(
            np.array(window.input_ids)[window.loss_mask].tolist()
        )
        assert window_loss_text == "".join(
            window.text[start:end] for start, end in window.loss_spans
        )
        seen_turns += parsed_turns[window.repeated_turns :]
        loss_text += window_loss_text
    assert seen_turns == turns
    assert loss_text == "".join(text for role, text in turns if role == "assistant")


def test_markers_in_text_or_role_cannot_inject_turns(spark, tokenizer):
    rng = random.Random(0)
    fragments = [
        chat.TURN_START,
        chat.TURN_END,
        "assistant",
        "<",
        "|",
        "\\",
        "n",
        "\n",
        "\r",
        "😀",
    ]
    turns = [
        tuple("".join(rng.choices(fragments, k=k)) for k in (n % 3, 6))
        for n in range(500)
    ]
    turns_df = frame(
        spark, TURNS_SCHEMA, [(1, n, *turn) for n, turn in enumerate(turns)]
    )
    digests_df = chat.compute_conversation_digests(
        chat.format_conversations(turns_df, tokenizer)
    )
    assert_rows(digests_df.select(DIGEST_COLUMNS), [reference_digests(1, turns)])


def test_sample_conversations_round_trip(spark, sample_dir):
    conversations_df = queries.read_table(spark, sample_dir, "conversations")
    grouped = conversations_df.toPandas().sort_values("turn").groupby("conv_id")
    expected = [
        reference_digests(conv_id, list(zip(group.role, group.text)))
        for conv_id, group in grouped
    ]
    assert_rows(
        queries.formatted_chat_digests(conversations_df).select(DIGEST_COLUMNS),
        expected,
    )


def test_edge_case_rows_are_preserved_in_deterministic_order(spark, tokenizer):
    conversations = {
        1: [
            (None, "user", "first"),
            (-5, None, "b"),
            (0, "assistant", None),
            (0, "user", ""),
        ],
        2: [
            (0, "system", "rules"),
            (1, "assistant", VERY_LONG_TEXT),
            (2**62, "assistant", "late"),
        ],
        3: [(0, "system", "rules"), *[(1, "assistant", "the same row")] * 50],
        None: [(0, "assistant", "no id")],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    turns_df = with_conflicting_columns(frame(spark, TURNS_SCHEMA, rows[::-1]))
    windows_df = chat.format_conversations(
        turns_df, tokenizer, chat.ChatBudget(section_turns=4)
    )
    expected = [
        reference_digests(conv_id, [turn[1:] for turn in turns])
        for conv_id, turns in conversations.items()
    ]
    assert_rows(
        chat.compute_conversation_digests(windows_df).select(DIGEST_COLUMNS), expected
    )
    assert_rows(
        windows_df.where("over_budget").select("conv_id", "repeated_turns"), [(2, 1)]
    )


def test_empty_input_produces_no_windows(spark):
    assert queries.formatted_chat_digests(frame(spark, TURNS_SCHEMA, [])).isEmpty()
