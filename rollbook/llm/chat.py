"""Format conversations as training windows that fit a token budget.

Window boundaries are chosen from prefix sums of per-turn token counts. Each window after the first
starts with the conversation's system turn and recent history. Both are excluded from the loss mask,
so every assistant message is a training target exactly once.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rollbook.llm import chat_template
from rollbook.llm.batches import (
    Batches,
    lengths_to_offsets,
    slice_by_text_bytes,
    rebatch_by_group,
)
from rollbook.llm.corpus import pack_rows, store_with_count
from rollbook.llm.tokenizing import Encoder, SharedTokenizer
from rollbook.operators.joins import join_groups
from rollbook.operators.numbering import number_rows_per_group

_WINDOW_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "first_turn": pa.int64(),
        "repeated_turns": pa.int32(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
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
_TURN_SORT_COLUMNS = ["unnumbered", "turn", "role", "text"]
_SYSTEM_COPY, _HISTORY_COPY, _OWN = range(3)


@dataclass(frozen=True)
class WindowBudget:
    """Limits on a window's total ``tokens`` and on the turns and tokens of repeated history.

    A new window also starts every ``section_turns`` turns, so the sections of a very long
    conversation can be formatted by separate tasks.
    """

    tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 1024
    section_turns: int = 1024

    def __post_init__(self):
        if not 0 <= self.history_turns < self.section_turns:
            raise ValueError("The history must have fewer turns than a section.")


class _Turn(NamedTuple):
    """A formatted turn. ``body`` and ``body_ids`` are its message's character and token slices."""

    role: str
    text: str
    ids: np.ndarray
    body: slice
    body_ids: slice


def format_conversations(
    turns: DataFrame,
    budget: WindowBudget = WindowBudget(),
    tokenizer: str | None = None,
) -> DataFrame:
    """Build training windows from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each window has a ``conv_id``, the index of its first new turn (``first_turn``), and the number
    of ``repeated_turns`` before it. ``loss_spans`` marks the new assistant messages in ``text``, and
    ``loss_mask`` marks them in ``input_ids``. Special tokens missing from the vocabulary are
    appended to it. Turns are never truncated: one that does not fit alongside the system turn gets
    a window flagged ``over_budget``.

    Null texts and roles are treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one
    conversation. Empty input produces no windows, and other columns are ignored.
    """
    turns_df = (
        pack_rows(turns, "conv_id", "turn", "role")
        .drop("row")
        .fillna({"role": ""})
        .withColumn("unnumbered", F.isnull("turn"))
    )
    shared = SharedTokenizer(turns.sparkSession, tokenizer)
    return (
        _assign_sections(turns_df, budget)
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", "section", "part", *_TURN_SORT_COLUMNS)
        .mapInArrow(
            partial(_format_batches, shared, budget), from_arrow_schema(_WINDOW_SCHEMA)
        )
    )


def digest_conversations(windows: DataFrame) -> DataFrame:
    """Compute counts and checksums to verify that no turn or target was lost or duplicated.

    Parses the window text and returns, per ``conv_id``: ``n_turns``; ``turns_sha256`` over every
    role and text, each followed by a line feed; ``loss_chars`` and ``loss_sha256`` over the
    unescaped text in the loss spans; ``formatted_chars``; and ``n_windows``. SHA-256 must be
    computed sequentially, so a conversation's windows stream through a single task, which holds
    only a few in memory at a time.
    """
    return (
        windows.select("conv_id", "first_turn", "repeated_turns", "text", "loss_spans")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_turn")
        .mapInArrow(_digest_batches, from_arrow_schema(_DIGEST_SCHEMA))
    )


def _assign_sections(turns_df: DataFrame, budget: WindowBudget) -> DataFrame:
    """Assign each turn a ``section``, and copy system and history turns into later sections."""
    section_size = budget.section_turns
    unsplit_df = turns_df.withColumns(
        {"section": F.lit(0).cast("long"), "part": F.lit(_OWN)}
    )
    turn_counts_df = turns_df.groupBy("conv_id").agg(F.count("*").alias("length"))
    long_convs_df, num_long_convs = store_with_count(
        turn_counts_df.where(F.col("length") > section_size)
    )
    if not num_long_convs:
        return unsplit_df

    numbered_df = number_rows_per_group(
        join_groups(turns_df, long_convs_df, ["conv_id"]),
        "conv_id",
        _TURN_SORT_COLUMNS,
        "number",
    ).withColumn("own", F.expr(f"(number - 1) div {section_size}"))
    sectioned_df = numbered_df.selectExpr(
        *turns_df.columns, "own AS section", f"{_OWN} AS part"
    )
    history_df = numbered_df.where(
        f"(own + 1) * {section_size} - number < {budget.history_turns}"
    ).selectExpr(*turns_df.columns, "own + 1", str(_HISTORY_COPY))
    system_df = numbered_df.where("number = 1 AND role = 'system'").selectExpr(
        *turns_df.columns,
        f"explode(sequence(1L, (length - 1) div {section_size}))",
        str(_SYSTEM_COPY),
    )
    short_convs_df = join_groups(unsplit_df, long_convs_df, ["conv_id"], "left_anti")
    return short_convs_df.union(sectioned_df).union(history_df).union(system_df)


def _format_batches(
    shared: SharedTokenizer, budget: WindowBudget, batches: Batches
) -> Batches:
    for batch, group_offsets in rebatch_by_group(batches, "conv_id", "section"):
        rendered = _render_turns(
            shared.encoder(), batch["role"].to_pylist(), batch["text"].to_pylist()
        )
        parts = batch["part"].to_numpy()
        sections = batch["section"].to_numpy()
        windows = []
        for start, end in pairwise(group_offsets):
            turns, num_copied = rendered[start:end], int(
                np.sum(parts[start:end] != _OWN)
            )
            starts_with_system = sections[start] == 0 and turns[0].role == "system"
            num_pinned = int(starts_with_system or parts[start] == _SYSTEM_COPY)
            token_offsets = lengths_to_offsets([len(turn.ids) for turn in turns])
            for history_start, new_start, new_end in _compute_window_spans(
                token_offsets, num_pinned, num_copied, budget
            ):
                repeated_turns = (
                    turns[: min(num_pinned, new_start)] + turns[history_start:new_start]
                )
                window = _build_window(repeated_turns, turns[new_start:new_end], budget)
                window["conv_id"] = batch["conv_id"][start].as_py()
                window["first_turn"] = (
                    sections[start] * budget.section_turns + new_start - num_copied
                )
                windows.append(window)
        yield pa.RecordBatch.from_pylist(windows, _WINDOW_SCHEMA)


def _compute_window_spans(
    token_offsets: np.ndarray, num_pinned: int, new_start: int, budget: WindowBudget
) -> Iterator[tuple[int, int, int]]:
    """Yield the turn indices ``(history_start, new_start, new_end)`` of each window."""
    capacity = budget.tokens - token_offsets[num_pinned]
    while new_start < len(token_offsets) - 1:
        content_start = max(new_start, num_pinned)
        min_end = min(content_start + 1, len(token_offsets) - 1)
        history_budget = min(
            budget.history_tokens,
            capacity - (token_offsets[min_end] - token_offsets[content_start]),
        )
        earliest_start = np.searchsorted(
            token_offsets, token_offsets[content_start] - max(history_budget, 0)
        )
        history_start = max(
            earliest_start, content_start - budget.history_turns, num_pinned
        )
        new_end = max(
            np.searchsorted(
                token_offsets, token_offsets[history_start] + capacity, "right"
            )
            - 1,
            min_end,
        )
        yield history_start, new_start, new_end
        new_start = new_end


def _render_turns(encoder: Encoder, roles: list[str], texts: list[str]) -> list[_Turn]:
    """Render turns, tokenizing headers and bodies separately so no token spans a mask boundary."""
    headers = [chat_template.format_role_header(role) for role in roles]
    bodies = [chat_template.escape(text) for text in texts]
    encoded = encoder.encode(pa.array([*headers, *bodies, "\n"], pa.large_string()))
    ids = np.split(encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:-1])
    encoder.tokenizer.add_special_tokens([chat_template.START, chat_template.END])
    start_id, end_id = map(
        encoder.tokenizer.token_to_id, (chat_template.START, chat_template.END)
    )

    turns = []
    for role, header, body, header_ids, body_ids in zip(
        roles, headers, bodies, ids, ids[len(roles) :]
    ):
        prefix = chat_template.START + header
        num_prefix_tokens = 1 + len(header_ids)
        turns.append(
            _Turn(
                role,
                f"{prefix}{body}{chat_template.END}\n",
                np.concatenate(
                    [[start_id], header_ids, body_ids, [end_id], ids[-1]], dtype="i4"
                ),
                slice(len(prefix), len(prefix) + len(body)),
                slice(num_prefix_tokens, num_prefix_tokens + len(body_ids)),
            )
        )
    return turns


def _build_window(
    repeated_turns: list[_Turn], new_turns: list[_Turn], budget: WindowBudget
) -> dict:
    turns = repeated_turns + new_turns
    masks = [np.zeros(len(turn.ids), bool) for turn in turns]
    char_offsets = lengths_to_offsets([len(turn.text) for turn in turns])
    spans = []
    for turn, mask, offset in zip(
        new_turns, masks[len(repeated_turns) :], char_offsets[len(repeated_turns) :]
    ):
        if turn.role == "assistant":
            mask[turn.body_ids] = True
            spans.append((offset + turn.body.start, offset + turn.body.stop))
    return {
        "repeated_turns": len(repeated_turns),
        "text": "".join(turn.text for turn in turns),
        "loss_spans": spans,
        "input_ids": np.concatenate([turn.ids for turn in turns]),
        "loss_mask": np.concatenate(masks),
        "over_budget": sum(map(len, masks)) > budget.tokens,
    }


def _digest_batches(batches: Batches) -> Batches:
    windows = (
        window for batch in slice_by_text_bytes(batches) for window in batch.to_pylist()
    )
    digests = []
    for conv_id, conv_windows in groupby(windows, itemgetter("conv_id")):
        digests.append({"conv_id": conv_id} | _digest_conversation(conv_windows))
        if len(digests) == 10_000:
            yield pa.RecordBatch.from_pylist(digests, _DIGEST_SCHEMA)
            digests = []
    yield pa.RecordBatch.from_pylist(digests, _DIGEST_SCHEMA)


def _digest_conversation(windows: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars", "n_windows"], 0)
    for window in windows:
        totals["n_windows"] += 1
        totals["formatted_chars"] += len(window["text"])
        for role, text in chat_template.parse_turns(window["text"])[
            window["repeated_turns"] :
        ]:
            totals["n_turns"] += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in window["loss_spans"]:
            target = chat_template.unescape(window["text"][span["start"] : span["end"]])
            totals["loss_chars"] += len(target)
            loss_hash.update(target.encode())
    return totals | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
