"""Chat formatting with any template, with turns located by rendering ever longer prefixes.

The template is a black box: a function from a list of (role, text) turns to a
string. Each conversation is rendered turn by turn, and where the output of
one more turn starts with the output before it, the rest is that turn's span.
A template whose output does not start so has rewritten history; the
conversation is marked with the first such turn and has no spans. Within a
span, the text of a turn to learn from is found by rendering the turn with two
other texts: what both outputs share before and after them is the template's own.

A conversation is one row of output, so it is put together as one row.
Turns are ordered by turn number, NULL first, then role and text, so that
repeated turns have one order; NULL roles and texts are empty. Rows without a
conversation id form one conversation. An empty table gives no rows.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layercake.llm import shared

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
FORMATTED = ("conv_id long, formatted string, turn_ends array<long>, "
             "loss_spans array<struct<start: long, end: long>>, rewritten_turn int")


def escape(text: str) -> str:
    """``text`` without any ``<|``: each gets a backslash, and one more where it has some already."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text) if "|" in text else text


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def marked_turns(turns: list[Turn]) -> str:
    """The default template: every turn between control strings, which can't occur inside a role or text."""
    return "".join(f"{START}{escape(role)}{MIDDLE}{escape(text)}{END}\n" for role, text in turns)


def parse_marked_turns(formatted: str) -> list[Turn]:
    """The turns that ``marked_turns`` was given."""
    turns = []
    for part in formatted.split(START)[1:]:
        role, rest = part.split(MIDDLE)
        turns.append((unescape(role), unescape(rest.removesuffix(f"{END}\n"))))
    return turns


def render(turns: list[Turn], template: Template, learn: str) -> tuple[str, list[int], list[tuple[int, int]], int | None]:
    """The formatted turns, where each ends, the spans of texts by role ``learn``, and the first turn that rewrote."""
    before, ends, spans = template([]), [], []
    for k, (role, _) in enumerate(turns):
        after = template(turns[:k + 1])
        if not after.startswith(before):
            return template(turns), [], [], k
        if role == learn:
            probes = [template([*turns[:k], (role, probe)]) for probe in ("x", "y")]
            head = len(commonprefix(probes))
            spans.append((head, len(after) - (len(probes[0]) - head - 1)))
        ends.append(len(after))
        before = after
    return before, ends, spans, None


def format_conversations(conversations: DataFrame, template: Template = marked_turns, learn: str = "assistant") -> DataFrame:
    """One row per conversation of (conv_id, turn, role, text) rows.

    ``turn_ends`` has the end of each turn in ``formatted`` and ``loss_spans``
    the texts to learn from, both in code points. ``rewritten_turn`` is the place of the first
    turn at which the template rewrote earlier output, else NULL.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()), ("turn_ends", pa.list_(pa.int64())),
                            ("loss_spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                            ("rewritten_turn", pa.int32())])
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                rows = []
                for row in batch.slice(at, 200).to_pylist():
                    turns = [(t["role"], t["text"]) for t in row["turns"]]
                    text, ends, spans, rewritten = render(turns, template, learn)
                    rows.append({"conv_id": row["conv_id"], "formatted": text, "turn_ends": ends,
                                 "loss_spans": [{"start": a, "end": b} for a, b in spans], "rewritten_turn": rewritten})
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    turn = F.struct("turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    grouped = conversations.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.sort_array(F.collect_list(turn)).alias("turns"))
    return grouped.mapInArrow(convert, FORMATTED)


def read_back(formatted: DataFrame) -> DataFrame:
    """What the default template's output holds, per conversation.

    Returns conv_id, turns_text (role, line feed, text, line feed per turn), n_turns,
    loss_text (the unescaped text under the loss mask) and formatted_chars.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in shared.slices(batches, "formatted"):
            rows = []
            for text, spans in zip(batch["formatted"].to_pylist(), batch["loss_spans"].to_pylist()):
                turns = parse_marked_turns(text)
                loss = "".join(unescape(text[s["start"]:s["end"]]) for s in spans)
                rows.append((len(turns), "".join(f"{role}\n{own}\n" for role, own in turns), loss, len(text)))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.string(), pa.string(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch["conv_id"], *columns],
                                             names=["conv_id", "n_turns", "turns_text", "loss_text", "formatted_chars"])

    return formatted.select("conv_id", "formatted", "loss_spans").mapInArrow(
        parse, "conv_id long, n_turns long, turns_text string, loss_text string, formatted_chars long")


def digests(conversations: DataFrame) -> DataFrame:
    """Formats ``conversations`` and sums up what the output holds: turns, text under the loss mask and length."""
    return read_back(format_conversations(conversations)).select(
        "conv_id", "n_turns", F.sha2("turns_text", 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars")
