"""Chat conversations as training windows with a token budget.

Each window opens with the conversation's system turn and repeats the turns just before it as context, then
takes new turns as long as all of them fit the budget together. Turns are never cut. The loss mask covers every
assistant text once: repeated turns are masked. Prefix sums of the turns' tokens divide long conversations into
sections, whose windows are filled apart from each other.

A turn is written as ``<|im_start|>role<|im_sep|>text<|im_end|>``. Control strings of this and other
templates inside a role or text are broken up by a word joiner after their first sign; reading takes it out again.
"""

from __future__ import annotations

import hashlib
import re
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basingrid.llm.scratch import Scratch

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
JOINER = "\u2060"
#: What follows the first sign of a control string: <|, <s>, </s>, [INST], [/INST], <<SYS>> and <</SYS>>.
CONTROL = r"(?=\||/?s>|/?INST\]|</?SYS>>)"
WINDOW_TOKENS, HISTORY_TOKENS = 1024, 256
TURN_TOKENS = 3
BLOCK_TURNS = 1000
SECTION_WINDOWS = 256


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])({JOINER}*){CONTROL}", f"$1{JOINER}$2")


def unescape(text: str) -> str:
    return re.sub(rf"([<\[]){JOINER}({JOINER}*){CONTROL}", r"\1\2", text)


def most_tokens(text: Column) -> Column:
    """The UTF-8 bytes of a text: no byte-level tokenizer makes more tokens."""
    return F.octet_length(text)


def placed_turns(conversations: DataFrame, tokens=most_tokens) -> DataFrame:
    """Turns with their tokens as written and the number of tokens before them in their conversation (``start``).

    Sums are taken in blocks of turn numbers first, so a conversation of any length is spread over tasks.
    """
    turns = conversations.select("conv_id", F.coalesce("turn", F.lit(-1)).alias("turn"),
                                 *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    written = tokens(escape(F.col("role"))) + tokens(escape(F.col("text"))) + TURN_TOKENS
    turns = turns.withColumns({"block": F.floor(F.col("turn") / BLOCK_TURNS), "tokens": written.cast("long")})
    turns = Scratch(conversations.sparkSession, "chat-windows").store("turns", turns)
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    blocks = turns.groupBy("conv_id", "block").agg(F.sum("tokens").alias("tokens")).select(
        "conv_id", "block", F.coalesce(F.sum("tokens").over(earlier.partitionBy("conv_id").orderBy("block")), F.lit(0)).alias("before"))
    inside = earlier.partitionBy("conv_id", "block").orderBy("turn", "role", "text")
    turns = turns.withColumn("inside", F.coalesce(F.sum("tokens").over(inside), F.lit(0)))
    return turns.join(blocks, ["conv_id", "block"]).withColumn("start", F.col("before") + F.col("inside")).drop("block", "before", "inside")


def fill_windows(turns: DataFrame, window: int, history: int) -> DataFrame:
    """Columns conv_id, window and turns (role, text, repeated), from sections of turns in order.

    Only the window being filled and the turns it may repeat are held in memory.
    """
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        section, current, schema = None, None, None
        for batch in batches:
            schema = schema or pa.schema([batch.schema.field("conv_id"), ("window", pa.int64()), ("turns", pa.list_(pa.struct(
                [("role", pa.string()), ("text", pa.string()), ("repeated", pa.bool_())])))])
            done = []
            for turn in batch.to_pylist():
                if section != (turn["conv_id"], turn["section"]):
                    done += [current] if current else []
                    section, current, system, recent, held = (turn["conv_id"], turn["section"]), None, [], deque(), 0
                if turn["fresh"] and (current is None or turn["tokens"] > room):
                    done += [current] if current else []
                    room, context = window - sum(x["tokens"] for x in system), []
                    for earlier in reversed(recent):
                        if sum(x["tokens"] for x in context) + earlier["tokens"] > min(history, room - turn["tokens"]):
                            break
                        context.append(earlier)
                    room -= sum(x["tokens"] for x in context)
                    current = {"conv_id": turn["conv_id"], "window": turn["start"],
                               "turns": [x | {"repeated": True} for x in system + context[::-1]]}
                if turn["fresh"]:
                    current["turns"].append(turn | {"repeated": False})
                    room -= turn["tokens"]
                if turn["start"] == 0 and turn["role"] == "system":
                    system = [turn]
                    continue
                recent.append(turn)
                held += turn["tokens"]
                while held > history:
                    held -= recent.popleft()["tokens"]
            yield pa.RecordBatch.from_pylist(done, schema)
        if current:
            yield pa.RecordBatch.from_pylist([current], schema)

    ordered = turns.repartition("conv_id", "section").sortWithinPartitions("conv_id", "section", "start")
    return ordered.mapInArrow(fill, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, window long, "
                                    "turns array<struct<role:string,text:string,repeated:boolean>>")


def chat_windows(conversations: DataFrame, window: int = WINDOW_TOKENS, history: int = HISTORY_TOKENS, tokens=most_tokens) -> DataFrame:
    """Columns conv_id, window, text, n_repeated and loss (character ranges of ``text`` under the loss mask).

    ``window`` is the number of tokens before a window's first new turn. System turn, repeated turns (at most
    ``history`` tokens) and new turns have at most ``window`` tokens together; only a window with a single new turn, too
    long beside the system turn, has more. ``tokens`` counts a text column's tokens; the default never counts too few.
    Rows without a conv_id belong to no conversation and are left out.
    Rows are taken by turn, then role and text; null turns come first, null roles and texts are empty, repeated
    rows are turns of their own.
    """
    span = SECTION_WINDOWS * window
    turns = placed_turns(conversations, tokens).withColumn("own", F.floor(F.col("start") / span))
    again = F.when((F.col("start") >= (F.col("own") + 1) * span - history) & (F.col("start") > 0), F.col("own") + 1)
    columns = ["conv_id", "section", "start", "tokens", "role", "text", "fresh"]
    placed = turns.withColumn("section", F.explode(F.array_compact(F.array("own", again)))).withColumn(
        "fresh", F.col("section") == F.col("own")).select(columns)
    later = turns.where("own > 0").select("conv_id", F.col("own").alias("section")).distinct()
    system = turns.where("start = 0 and role = 'system'").join(later, "conv_id").withColumn("fresh", F.lit(False)).select(columns)
    grouped = fill_windows(placed.union(system), window, history)
    parts = F.transform("turns", lambda turn: F.struct(
        F.concat(F.lit(START), escape(turn.role), F.lit(SEPARATOR)).alias("head"), escape(turn.text).alias("body"),
        ((turn.role == "assistant") & ~turn.repeated).alias("target")))
    spans = F.aggregate("parts", F.struct(F.lit(0).alias("at"), F.expr("array()").cast("array<struct<start:int,stop:int>>").alias("loss")),
                        lambda done, part: F.struct(
        (done.at + F.length(part.head) + F.length(part.body) + len(END)).alias("at"),
        F.when(part.target, F.concat(done.loss, F.array(F.struct(
            (done.at + F.length(part.head)).alias("start"), (done.at + F.length(part.head) + F.length(part.body)).alias("stop")))))
        .otherwise(done.loss).alias("loss")))
    text = F.array_join(F.transform("parts", lambda part: F.concat(part.head, part.body, F.lit(END))), "")
    return grouped.withColumn("parts", parts).select(
        "conv_id", "window", text.alias("text"), F.size(F.filter("turns", lambda turn: turn.repeated)).alias("n_repeated"), spans.loss.alias("loss"))


def read_turns(text: str, n_repeated: int) -> list[tuple[str, str]]:
    """Role and text of a window's turns, without the repeated ones at its start."""
    parts = [part[:-len(END)].split(SEPARATOR, 1) for part in text.split(START)[1:]]
    return [(unescape(role), unescape(body)) for role, body in parts[n_repeated:]]


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Per conversation, digests of its turns and of the texts under the loss mask, as read back from its windows.

    Windows arrive in order and are dropped once digested, so a conversation may be longer than memory.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if current is None or current["conv_id"] != row["conv_id"]:
                    current = {"conv_id": row["conv_id"], "n_turns": 0, "turns_sha256": hashlib.sha256(), "loss_chars": 0,
                               "loss_sha256": hashlib.sha256(), "formatted_chars": 0}
                    done.append(current)
                turns = read_turns(row["text"], row["n_repeated"])
                loss = [unescape(row["text"][span["start"]:span["stop"]]) for span in row["loss"]]
                current["n_turns"] += len(turns)
                current["turns_sha256"].update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
                current["loss_chars"] += sum(map(len, loss))
                current["loss_sha256"].update("".join(loss).encode())
                current["formatted_chars"] += len(row["text"])
            yield finished(done[:-1])
            done = done[-1:]
        yield finished(done)

    def finished(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([row | {key: row[key].hexdigest() for key in ("turns_sha256", "loss_sha256")} for row in rows], schema)

    ordered = windows.repartition("conv_id").sortWithinPartitions("conv_id", "window")
    return ordered.mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
