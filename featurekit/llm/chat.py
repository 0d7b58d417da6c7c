"""Chat formatting from event logs.

A conversation is stored as events: streamed pieces of messages, edits and
regenerations.  Events are folded into final messages, and each message is
rendered as one segment of training text.  Segments of a conversation, in
order, make up its text; a very long conversation therefore never has to be
held as a whole.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
# Strings that chat templates and tokenizers give a meaning; inside a text
# each is broken up by a backslash.
CONTROL_STRINGS = [
    "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]",
    "<<SYS>>", "<</SYS>>",
]
LEARNED_ROLE = "assistant"


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of event-sourced conversations.

    ``events``: conv_id, message (number within the conversation), seq (order
    within the message), kind, role, text.  A ``delta`` adds its text, an
    ``edit`` replaces all before it, and a ``regenerate`` discards all before
    it.  Returns conv_id, message, role and text.  Null texts are empty; null
    conversations and messages are keys like any other; ties in ``seq`` are
    taken in order of kind, role and text, and repeated events count again.
    Work is dealt out by message, so a long conversation is spread over tasks.
    """
    ordered = F.sort_array(
        F.collect_list(F.struct("seq", "kind", "role", F.coalesce("text", F.lit("")).alias("text")))
    )
    messages = events.groupBy("conv_id", "message").agg(
        F.max("role").alias("role"), ordered.alias("log")
    )
    restarts = F.transform(
        "log", lambda e, i: F.when(e["kind"].isin("edit", "regenerate"), i).otherwise(0)
    )
    messages = messages.withColumn("first", F.array_max(restarts))
    valid = F.filter("log", lambda e, i: (i >= F.col("first")) & (e["kind"] != "regenerate"))
    text = F.array_join(F.transform(valid, lambda e: e["text"]), "")
    return messages.select("conv_id", "message", "role", text.alias("text"))


def escape(text: str | Column) -> Column:
    """Break up control strings: a backslash follows their first character,
    and backslashes of the text are doubled."""
    marks = "|".join(re.escape(s[1:]) for s in CONTROL_STRINGS)
    doubled = F.regexp_replace(text, r"\\", r"\\\\")
    return F.regexp_replace(doubled, rf"([<\[])(?={marks})", r"$1\\")


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def render_messages(messages: DataFrame) -> DataFrame:
    """One segment of training text per message.

    Returns conv_id, message, segment, and the loss span: the characters of
    the segment that a model learns to write (``loss_start``, ``loss_end``),
    which are the message's text for assistants and none for other roles.
    Null roles and texts are empty.
    """
    role = F.regexp_replace(escape(F.coalesce("role", F.lit(""))), "\n", "\\\\\\\\\n")
    text = escape(F.coalesce("text", F.lit("")))
    parts = messages.select(
        "conv_id",
        "message",
        F.concat(F.lit(TURN_START), role, F.lit("\n")).alias("head"),
        text.alias("body"),
        F.coalesce(F.col("role") == LEARNED_ROLE, F.lit(False)).alias("learned"),
    )
    start = F.length("head")
    return parts.select(
        "conv_id",
        "message",
        F.concat("head", "body", F.lit(TURN_END)).alias("segment"),
        start.alias("loss_start"),
        F.when(F.col("learned"), start + F.length("body")).otherwise(start).alias("loss_end"),
    )


_TURN = re.compile(
    re.escape(TURN_START) + r"((?:[^\\\n]|\\.)*)\n(.*?)" + re.escape(TURN_END), re.DOTALL
)


def summarize_conversations(segments: DataFrame) -> DataFrame:
    """Read rendered conversations back and take digests of them.

    Returns conv_id, n_turns, turns_sha256 (of each turn's role and text, a
    line feed after each), loss_chars and loss_sha256 (of all text under the
    loss spans) and formatted_chars.  Segments stream through in order, so
    memory doesn't grow with a conversation's length.
    """
    id_type = segments.schema["conv_id"].dataType.simpleString()
    ordered = segments.repartition("conv_id").sortWithinPartitions("conv_id", "message")

    def row(conv_id, s):
        return [conv_id, s["turns"], s["text"].hexdigest(), s["chars"], s["loss"].hexdigest(), s["size"]]

    def run(batches):
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        current, state, id_arrow = None, None, None

        def out(rows):
            columns = list(zip(*rows)) or [[]] * len(names)
            types = [id_arrow, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        for batch in batches:
            id_arrow, done = batch.column(0).type, []
            for conv_id, segment, start, end in zip(*(c.to_pylist() for c in batch.columns)):
                if state is None or conv_id != current:
                    if state is not None:
                        done.append(row(current, state))
                    current = conv_id
                    state = {"turns": 0, "chars": 0, "size": 0, "text": hashlib.sha256(), "loss": hashlib.sha256()}
                for role, text in _TURN.findall(segment):
                    state["turns"] += 1
                    state["text"].update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                learned = unescape(segment[start:end])
                state["chars"] += len(learned)
                state["loss"].update(learned.encode())
                state["size"] += len(segment)
            yield out(done)
        if state is not None:
            yield out([row(current, state)])

    return ordered.select("conv_id", "segment", "loss_start", "loss_end").mapInArrow(
        run,
        f"conv_id {id_type}, n_turns bigint, turns_sha256 string, loss_chars bigint, "
        "loss_sha256 string, formatted_chars bigint",
    )
