"""Format conversations as training text with a mask of what the model should learn.

Turns are collected per conversation, sorted, and neighbours of the same role
merged into one block.  A block reads

    <|start|>role<|message|>text<|message|>next text of the same role<|end|>

Texts and roles may themselves hold control strings, of this template or of other
common ones.  Each gets a backslash after its first character (one more where
there are some already), so no text can end its turn or open another, and
``unescaped`` gives back exactly what was written.  All other text stays as it is.

``loss_spans`` lists the stretches (begin, length in characters) of the learned
role's messages, in order.

Odd input: null text and null role count as empty; rows without a turn number come
first; rows with the same turn number are ordered by role, then text; repeated rows
are repeated messages; conversations with a null id form one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"
LEARNED_ROLE = "assistant"

# What follows the first character of a control string: <|, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
_CONTROL = r"([<\[])(\\*)(\||/?s>|</?SYS>>|/?INST\])"
_ESCAPED = r"([<\[])\\(\\*)(\||/?s>|</?SYS>>|/?INST\])"


def escaped(text: Column) -> Column:
    """``text`` without any control string."""
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def _merged(turns: Column) -> Column:
    """Neighbouring turns of one role as one block: array of (role, texts)."""
    ends = F.filter(
        F.sequence(F.lit(1), F.size(turns)),
        lambda i: (i == F.size(turns)) | (F.get(turns, i)["role"] != F.get(turns, i - 1)["role"]),
    )
    return F.transform(
        F.arrays_zip(F.concat(F.array(F.lit(0)), F.slice(ends, F.lit(1), F.size(ends) - 1)).alias("begin"),
                     ends.alias("end")),
        lambda b: F.struct(
            F.get(turns, b["begin"])["role"].alias("role"),
            F.slice(turns, b["begin"] + 1, b["end"] - b["begin"])["text"].alias("texts")),
    )


def _spans(blocks: Column, role: str) -> Column:
    """(begin, length) of every message of ``role`` in the text that the blocks make."""
    def message(state: Column, text: Column, learned: Column) -> Column:
        begin = state["at"] + len(MESSAGE)
        span = F.struct(begin.alias("begin"), F.length(text).alias("length"))
        return F.struct(
            (begin + F.length(text)).alias("at"),
            F.when(learned, F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    def block(state: Column, b: Column) -> Column:
        opened = F.struct((state["at"] + len(START) + F.length(b["role"])).alias("at"), state["spans"].alias("spans"))
        done = F.aggregate(b["texts"], opened, lambda s, text: message(s, text, b["role"] == role))
        return F.struct((done["at"] + len(END)).alias("at"), done["spans"].alias("spans"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<begin:int,length:int>>").alias("spans"))
    return F.aggregate(blocks, nothing, block, lambda s: s["spans"])


def formatted(conversations: DataFrame, learned_role: str = LEARNED_ROLE) -> DataFrame:
    """(conv_id, formatted, loss_spans): one row for each conversation of (conv_id, turn, role, text)."""
    plain = lambda name: escaped(F.coalesce(F.col(name), F.lit(""))).alias(name)
    turns = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))
    collected = (
        conversations.select("conv_id", F.coalesce("turn", F.lit(-(1 << 63))).alias("turn"), plain("role"), plain("text"))
        .groupBy("conv_id").agg(turns.alias("turns"))
    )
    block = lambda b: F.concat(F.lit(START), b["role"], F.lit(MESSAGE), F.array_join(b["texts"], MESSAGE), F.lit(END))
    return collected.select("conv_id", _merged(F.col("turns")).alias("blocks")).select(
        "conv_id",
        F.array_join(F.transform("blocks", block), "").alias("formatted"),
        _spans(F.col("blocks"), learned_role).alias("loss_spans"),
    )


def turns_of(text: Column) -> Column:
    """The turns that a formatted conversation was made of: array of (role, text)."""
    def messages(block: Column) -> Column:
        parts = F.split(block, r"<\|message\|>", -1)
        return F.transform(
            F.slice(parts, F.lit(2), F.size(parts) - 1),
            lambda t: F.struct(unescaped(parts[0]).alias("role"), unescaped(t).alias("text")))

    blocks = F.split(text, r"<\|end\|>(?:<\|start\|>)?", -1)
    first = F.substring(blocks[0], len(START) + 1, 1 << 30)
    rest = F.slice(blocks, F.lit(2), F.size(blocks) - 2)
    return F.flatten(F.transform(F.concat(F.array(first), rest), messages))


def learned_text(text: Column, spans: Column) -> Column:
    """All text under the loss mask as it was written, nothing between."""
    return F.array_join(F.transform(spans, lambda s: unescaped(F.substring(text, s["begin"] + 1, s["length"]))), "")


def digests(chats: DataFrame) -> DataFrame:
    """Size and digest of each formatted conversation's turns and learned text, read back from the output."""
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (
        chats.select("conv_id", F.char_length("formatted").cast("long").alias("formatted_chars"),
                     turns_of(F.col("formatted")).alias("turns"),
                     learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
        .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(listed, 256).alias("turns_sha256"),
                F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                "formatted_chars")
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations and sum up what can be read back from the result."""
    return digests(formatted(conversations))
