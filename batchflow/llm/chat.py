"""Chat formatting with a grammar round trip.

A conversation is rendered as turns ``<|im_start|>role\\ntext<|im_end|>\\n``.
Texts may hold the markers themselves, which the parser accepts nowhere but
around a text.  So every rendered turn is parsed again: where the parser doesn't give back the source, the turn is escaped,
until both are identical.  Escaping adds a backslash after each ``<`` that
stands before ``|`` (with any backslashes between), and the parser takes one
off again, so a text that already looks escaped survives too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: The role whose texts are trained on.
LEARNED_ROLE = "assistant"


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """A role is one line: backslashes and line feeds are written out, markers escaped."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def parse(chat: str) -> list[tuple[str, str, int, int]]:
    """``role, text, start, end`` of each turn; start and end span the text as rendered."""
    turns, at = [], 0
    while at < len(chat):
        role, line, end = at + len(START), chat.find("\n", at), chat.find(END, at)
        if not (chat.startswith(START, at) and role <= line < end and chat.startswith("\n", end + len(END))
                and chat.find(START, role, end) < 0):
            raise ValueError(f"no turn at character {at}")
        turns.append((unescape_role(chat[role:line]), unescape(chat[line + 1:end]), line + 1, end))
        at = end + len(END) + 1
    return turns


def render_turn(role: str, text: str) -> str:
    """The turn as it is, or escaped if that doesn't parse back to itself."""
    for as_role, as_text in ((role, text), (escape_role(role), text), (escape_role(role), escape(text))):
        chat = f"{START}{as_role}\n{as_text}{END}\n"
        try:
            if [t[:2] for t in parse(chat)] == [(role, text)]:
                return chat
        except ValueError:
            pass
    raise ValueError("a turn doesn't survive escaping")


def format_chats(turns: DataFrame) -> DataFrame:
    """``conv_id, chat, loss_spans``: one rendered text per conversation of ``conv_id, turn, role, text``.

    ``loss_spans`` are the character spans of the assistant's texts.  NULL
    roles and texts are empty.  Turns come in order of ``turn`` (NULL first),
    ties by role and text; repeated rows are turns of their own.  A NULL
    ``conv_id`` is a conversation.  Other columns are ignored.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", text("role"), text("text")))).alias("turns"))
    kind = turns.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chats, spans = [], []
            for rows in batch.column("turns").to_pylist():
                parts, at, learned = [], 0, []
                for row in rows:
                    part = render_turn(row["role"], row["text"])
                    if row["role"] == LEARNED_ROLE:
                        _, _, start, end = parse(part)[0]
                        learned.append({"start": at + start, "end": at + end})
                    parts.append(part)
                    at += len(part)
                chats.append("".join(parts))
                spans.append(learned)
            yield pa.RecordBatch.from_arrays([
                batch.column("conv_id"), pa.array(chats, pa.string()),
                pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                ["conv_id", "chat", "loss_spans"])

    return grouped.mapInArrow(run, f"conv_id {kind}, chat string, loss_spans array<struct<start:bigint,end:bigint>>")


def read_chats(chats: DataFrame) -> DataFrame:
    """``conv_id, chat, turns, loss_text``: a result of ``format_chats`` parsed again.

    ``loss_text`` is all text under the spans, unescaped, nothing between.
    """
    kind = chats.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            texts = batch.column("chat").to_pylist()
            turns = [[{"role": r, "text": t} for r, t, _, _ in parse(c)] for c in texts]
            learned = ["".join(unescape(c[s["start"]:s["end"]]) for s in spans)
                       for c, spans in zip(texts, batch.column("loss_spans").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("chat"), pa.array(turns, turn),
                                              pa.array(learned, pa.string())], ["conv_id", "chat", "turns", "loss_text"])

    return chats.select("conv_id", "chat", "loss_spans").mapInArrow(
        run, f"conv_id {kind}, chat string, turns array<struct<role:string,text:string>>, loss_text string")


def chat_digests(turns: DataFrame) -> DataFrame:
    """What the rendered conversations hold when read back: turns, text under the loss mask, and lengths."""
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    sha = lambda c: F.sha2(c.cast("binary"), 256)
    return read_chats(format_chats(turns)).select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), sha(F.array_join(lines, "")).alias("turns_sha256"),
        F.length("loss_text").cast("bigint").alias("loss_chars"), sha(F.col("loss_text")).alias("loss_sha256"),
        F.length("chat").cast("bigint").alias("formatted_chars"))
