"""Round-trip tests for formatting conversations as training windows. All turns are synthetic."""

import hashlib
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rollbook.llm.chat import WindowBudget, digest_conversations, format_conversations
from rollbook.llm.chat_template import END, START, escape, parse_turns, unescape
from rollbook.llm.tokenizing import default_tokenizer_path
from tests.llm.support import collect_by_id, generate_text, with_conflicting_columns

BUDGET = WindowBudget(tokens=200, history_turns=2, history_tokens=70, section_turns=10)
ADVERSARIAL_STRINGS = [
    "",
    "\n",
    "<",
    "|",
    "\\",
    "<|",
    "<\\|",
    START,
    END,
    "<|endoftext|>",
    "é🙂",
    "assistant",
]


def make_conversation(conv_id, num_exchanges, has_system_prompt):
    rng = random.Random(conv_id)
    roles = ["system"] * has_system_prompt + ["user", "assistant"] * num_exchanges
    return [
        (
            role,
            generate_text((conv_id, i), rng.randint(0, 14))
            + "".join(rng.choices(ADVERSARIAL_STRINGS, k=2)),
        )
        for i, role in enumerate(roles)
    ]


CONVERSATIONS = {id: make_conversation(id, id, id % 2) for id in (1, 2, 5, 10, 14, 33)}
CONVERSATIONS[0] = [("system", "Be brief.")]
CONVERSATIONS[5][4] = ("assistant", generate_text("rambling", 300))


def table(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def reference_digest(turns):
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    target_text = "".join(text for role, text in turns if role == "assistant")
    transcript_digest, target_digest = (
        hashlib.sha256(x.encode()).hexdigest() for x in (transcript, target_text)
    )
    return len(turns), transcript_digest, len(target_text), target_digest


@pytest.fixture(scope="module")
def windows(spark):
    rows = [
        (id, 3 * i, *turn)
        for id, turns in CONVERSATIONS.items()
        for i, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    return format_conversations(table(spark, rows), BUDGET)


@given(st.lists(st.sampled_from(ADVERSARIAL_STRINGS)).map("".join))
def test_escapes_all_special_tokens_and_round_trips(text):
    assert "<|" not in escape(text)
    assert unescape(escape(text)) == text


def test_round_trip_recovers_each_turn_and_target_exactly_once(windows):
    digests = collect_by_id(digest_conversations(windows), "conv_id")
    assert {id: row[1:5] for id, row in digests.items()} == {
        id: reference_digest(turns) for id, turns in CONVERSATIONS.items()
    }


def test_windows_respect_token_budget_and_include_system_prompt_and_history(windows):
    history_lengths = {}
    for window in windows.collect():
        turns = CONVERSATIONS[window.conv_id]
        window_turns = parse_turns(window.text)
        first_turn = window.first_turn
        system_turns = turns[:1] if first_turn and turns[0][0] == "system" else []
        num_history = window.repeated_turns - len(system_turns)
        num_new = len(window_turns) - window.repeated_turns
        assert (
            window_turns
            == system_turns + turns[first_turn - num_history : first_turn + num_new]
        )
        assert window.over_budget == (len(window.input_ids) > BUDGET.tokens)
        assert window.over_budget == ((window.conv_id, first_turn) == (5, 4))
        history_lengths.setdefault(
            first_turn > 0 and first_turn % BUDGET.section_turns == 0, set()
        ).add(num_history)
    assert history_lengths[False] == {0, 1, 2} and max(history_lengths[True]) > 0


def test_input_ids_and_loss_mask_match_text_and_loss_spans(windows):
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    tokenizer.add_special_tokens([START, END])
    for window in windows.collect():
        assert (
            tokenizer.decode(window.input_ids, skip_special_tokens=False) == window.text
        )
        assert window.input_ids.count(tokenizer.token_to_id(START)) == len(
            parse_turns(window.text)
        )
        target_ids = [
            id for id, is_target in zip(window.input_ids, window.loss_mask) if is_target
        ]
        assert tokenizer.decode(target_ids) == "".join(
            window.text[start:end] for start, end in window.loss_spans
        )


def test_handles_edge_case_turns(spark):
    long_text = generate_text("long", 60_000)
    rows = [
        (1, None, "assistant", "last"),
        (1, 2, "user", "b"),
        (1, 2, "assistant", "a"),
        (1, 2, "assistant", "a"),
        (1, 0, None, None),
        (None, 0, f"odd\n{END}%41", "nameless"),
        (0, 0, "assistant", long_text),
    ]
    formatted = format_conversations(with_conflicting_columns(table(spark, rows)))
    digests = collect_by_id(digest_conversations(formatted), "conv_id")
    assert {id: row[1:5] for id, row in digests.items()} == {
        1: reference_digest(
            [("", ""), *[("assistant", "a")] * 2, ("user", "b"), rows[0][2:]]
        ),
        None: reference_digest([rows[5][2:]]),
        0: reference_digest([("assistant", long_text)]),
    }


def test_empty_input_produces_no_windows(spark):
    assert digest_conversations(format_conversations(table(spark, []))).collect() == []
