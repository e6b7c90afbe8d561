"""Training texts from the event logs of chats.

A chat service logs what happens, not what a conversation looks like in the end: answers stream in as
pieces, users edit their messages, answers are generated anew. Events are sorted by sequence number
and folded into the final messages, which a template then renders as one text per conversation.

An event has ``conv_id``, ``seq``, ``message``, ``kind``, ``role`` and ``text``. Kinds: ``open`` starts a message
and gives its role and place; ``delta`` adds text to it; ``edit`` replaces its text; ``regenerate``
discards its text, and what follows builds it anew.

Messages are folded before conversations are gathered, so the events of a very long conversation
spread over many tasks; only its final messages meet in one row, which the rendered text is anyway.

The template marks turns as ``<|im_start|>role``, the text and ``<|im_end|>``. Control strings of
common chat templates inside texts are replaced by entities and can be restored exactly.

Defined cases: null texts and roles count as empty; a message without ``open`` event has an empty role and the
place of its first event; repeated deltas are added each time; messages that open at one
number are ordered by their id; an empty log gives no conversations; other columns are not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealcast.llm.columns import let

BEGIN, END = "<|im_start|>", "<|im_end|>"
#: What no text may hold in the rendered form.
CONTROLS = [BEGIN, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]


def escaped(text: Column) -> Column:
    """Text with control strings as entities: ``&c0;`` for the first, and ``&amp;`` for an ampersand."""
    text = F.replace(text, F.lit("&"), F.lit("&amp;"))
    for i, control in enumerate(CONTROLS):
        text = F.replace(text, F.lit(control), F.lit(f"&c{i};"))
    return text


def unescaped(text: Column) -> Column:
    for i, control in enumerate(CONTROLS):
        text = F.replace(text, F.lit(f"&c{i};"), F.lit(control))
    return F.replace(text, F.lit("&amp;"), F.lit("&"))


def fold_messages(events: DataFrame) -> DataFrame:
    """Final messages: ``conv_id``, ``seq`` (their place), ``message``, ``role`` and ``text``."""
    text = F.coalesce("text", F.lit(""))
    opens = F.col("kind") == "open"
    logs = events.groupBy("conv_id", "message").agg(
        F.coalesce(F.min(F.when(opens, F.col("seq"))), F.min("seq")).alias("seq"),
        F.coalesce(F.min_by("role", F.when(opens, F.col("seq"))), F.lit("")).alias("role"),
        F.max(F.when(F.col("kind").isin("edit", "regenerate"), F.col("seq"))).alias("reset"),
        F.collect_list(F.when(~opens, F.struct("seq", F.when(F.col("kind") != "regenerate", text).otherwise("").alias("text")))).alias("log"))
    final = F.filter(F.sort_array("log"), lambda e: F.col("reset").isNull() | (e["seq"] >= F.col("reset")))
    return logs.select("conv_id", "seq", "message", "role", F.array_join(F.transform(final, lambda e: e["text"]), "").alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """``conv_id`` and ``parts``: the formatted text in order, cut where the loss mask changes.

    ``trained`` parts are the texts of assistant messages; all parts joined are the formatted text.
    """

    def part(text: Column, trained: Column) -> Column:
        return F.struct(text.alias("text"), trained.alias("trained"))

    ordered = F.sort_array(F.collect_list(F.struct("seq", "message", "role", "text")))
    turns = messages.groupBy("conv_id").agg(ordered.alias("turns"))
    parts = F.transform("turns", lambda m: F.array(
        part(F.concat(F.lit(BEGIN), F.replace(escaped(m["role"]), F.lit("\n"), F.lit("&nl;")), F.lit("\n")), F.lit(False)),
        part(escaped(m["text"]), m["role"] == "assistant"),
        part(F.lit(END + "\n"), F.lit(False))))
    return turns.select("conv_id", F.flatten(parts).alias("parts"))


def read_turns(formatted: Column) -> Column:
    """Roles and texts of a formatted conversation."""
    marked = F.filter(F.split(formatted, r"\Q" + BEGIN + r"\E", -1), lambda _, i: i > 0)

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        start = F.char_length(role) + 2
        text = F.substr(part, start, F.char_length(part) - start + 1 - len(END + "\n"))
        return F.struct(unescaped(F.replace(role, F.lit("&nl;"), F.lit("\n"))).alias("role"), unescaped(text).alias("text"))

    return F.transform(marked, turn)


def format_conversations(events: DataFrame) -> DataFrame:
    """``conv_id``, ``formatted`` text and its ``parts`` with the loss mask."""
    return render(fold_messages(events)).select("conv_id", F.array_join("parts.text", "").alias("formatted"), "parts")


def format_digests(events: DataFrame) -> DataFrame:
    """Sizes and digests of formatted conversations, read back from their texts and loss masks."""
    turns = let(read_turns(F.col("formatted")), lambda t: F.struct(
        F.size(t).cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform(t, lambda m: F.concat(m["role"], F.lit("\n"), m["text"], F.lit("\n"))), ""), 256).alias("turns_sha256")))
    loss = let(F.array_join(F.transform(F.filter("parts", lambda p: p["trained"]), lambda p: unescaped(p["text"])), ""), lambda text: F.struct(
        F.char_length(text).cast("long").alias("loss_chars"), F.sha2(text, 256).alias("loss_sha256")))
    return format_conversations(events).select(
        "conv_id", turns.alias("t"), loss.alias("l"), F.char_length("formatted").cast("long").alias("formatted_chars")
    ).select("conv_id", "t.*", "l.*", "formatted_chars")
