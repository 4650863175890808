"""Conversations as training text, with the characters to learn from.

One line of text per conversation: each run of turns by the same role is a block

    <|start|>role<|text|>first turn<|next|>second turn<|end|>

Control strings inside roles and texts, those above and those of other chat templates,
get a backslash after their first character, and one more if they had some. Reading
back takes it away again. Everything here is a Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, NEXT, END = "<|start|>", "<|text|>", "<|next|>", "<|end|>\n"
LEARNED_ROLE = "assistant"
#: First character, backslashes and rest of: <| <s> </s> [INST] [/INST] <<SYS>> <</SYS>>
_FIRST, _REST = r"([<\[])", r"(\||/?s>|/?INST\]|</?SYS>>)"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, _FIRST + r"(\\*)" + _REST, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, _FIRST + r"\\(\\*)" + _REST, "$1$2$3")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One formatted text per conversation.

    Needs conv_id, turn, role and text; other columns are ignored. Turns are ordered by
    turn, then role and text; repeated rows stay. A null role or text counts as empty; rows
    without a conv_id form one conversation. Returns conv_id, formatted, and loss_spans:
    start and length, in characters of formatted, of every assistant text.
    """
    plain = lambda c: escaped(F.coalesce(F.col(c), F.lit("")))
    told = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", plain("role").alias("role"), plain("text").alias("text")))).alias("turns")
    )
    block = lambda t: F.struct(t["role"].alias("role"), F.array(t["text"]).alias("texts"))
    last = lambda blocks: F.element_at(blocks, -1)
    merged = lambda blocks, t: F.concat(
        F.slice(blocks, 1, F.size(blocks) - 1),
        F.array(F.struct(last(blocks)["role"].alias("role"), F.array_append(last(blocks)["texts"], t["text"]).alias("texts"))),
    )
    blocks = F.aggregate(
        F.slice("turns", 2, F.size("turns")),
        F.array(block(F.get("turns", F.lit(0)))),
        lambda done, t: F.when(last(done)["role"] == t["role"], merged(done, t)).otherwise(F.array_append(done, block(t))),
    )
    told = told.select("conv_id", blocks.alias("blocks"))
    head = lambda b: F.concat(F.lit(START), b["role"], F.lit(TEXT))
    written = F.transform("blocks", lambda b: F.concat(head(b), F.array_join(b["texts"], NEXT), F.lit(END)))
    # For each text: the characters of markup before and after it.
    parts = F.flatten(F.transform("blocks", lambda b: F.transform(b["texts"], lambda t, i: F.struct(
        F.when(i == 0, F.char_length(head(b))).otherwise(len(NEXT)).alias("before"),
        F.char_length(t).alias("length"),
        F.when(i == F.size(b["texts"]) - 1, len(END)).otherwise(0).alias("after"),
        (b["role"] == LEARNED_ROLE).alias("learned"),
    ))))
    span = lambda at, p: F.struct((at + p["before"]).alias("start"), p["length"].alias("length"))
    spans = F.aggregate(
        parts,
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans")),
        lambda a, p: F.struct(
            (a["at"] + p["before"] + p["length"] + p["after"]).alias("at"),
            F.when(p["learned"], F.array_append(a["spans"], span(a["at"], p))).otherwise(a["spans"]).alias("spans"),
        ),
        lambda a: a["spans"],
    )
    return told.select("conv_id", F.array_join(written, "").alias("formatted"), spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text: an array of role and text."""
    literal = lambda s: s.replace("|", r"\|")
    blocks = F.filter(F.split(formatted, literal(END)), lambda b: b != "")

    def turns(block: Column) -> Column:
        role = F.substring_index(F.substring(block, F.lit(len(START) + 1), F.char_length(block)), TEXT, 1)
        texts = F.split(F.substring(block, F.char_length(role) + len(START) + len(TEXT) + 1, F.char_length(block)), literal(NEXT))
        return F.transform(texts, lambda t: F.struct(unescaped(role).alias("role"), unescaped(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def learned_text(formatted: Column, spans: Column) -> Column:
    """What lies under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(spans, lambda s: unescaped(F.substring(formatted, s["start"] + 1, s["length"]))), "")
