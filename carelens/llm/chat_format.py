"""Conversations written as marked-up training texts, with a loss mask and their attachments.

A turn's content is a list of typed parts. A visitor turns each into text: text
parts are escaped, images, audio and documents leave a placeholder behind, and
the attachment list records what each placeholder refers to and how many
tokens the model puts in its place.

    <|turn|>user<|text|>What is this? <|image|><|end|><|turn|>assistant<|text|>A cat.<|end|>

Strings that a tokenizer may take for control are escaped in roles and texts by
a backslash after their first character; one that has backslashes there
already gets another, so that every text can be read back as it was.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Beginnings of control strings, of this template and of others that tokenizers know.
CONTROLS = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

PARTS = "array<struct<type:string,text:string,reference:string,width:int,height:int,seconds:double,pages:int>>"


def _control_pattern(backslashes: str) -> str:
    first = "".join(sorted({re.escape(c[0]) for c in CONTROLS}))
    rest = "|".join(re.escape(c[1:]) for c in CONTROLS)
    return rf"([{first}]){backslashes}(?={rest})"


def escape(text: Column) -> Column:
    """``text`` without control strings."""
    return F.regexp_replace(text, _control_pattern(r"(\\*)"), r"$1\\$2")


def unescape(text: Column) -> Column:
    """What :func:`escape` was given."""
    return F.regexp_replace(text, _control_pattern(r"\\(\\*)"), "$1$2")


@dataclass(frozen=True)
class PartVisitor:
    """Text and token count of a content part; the sizes say what one token of an attachment covers."""

    image_patch: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 1024

    def text(self, part: Column) -> tuple[Column, Column]:
        return escape(F.coalesce(part["text"], F.lit(""))), F.lit(None).cast("long")

    def image(self, part: Column) -> tuple[Column, Column]:
        across, down = (F.ceil(F.coalesce(part[side], F.lit(1)) / self.image_patch) for side in ("width", "height"))
        return F.lit("<|image|>"), across * down

    def audio(self, part: Column) -> tuple[Column, Column]:
        return F.lit("<|audio|>"), F.ceil(F.coalesce(part["seconds"], F.lit(0.0)) * self.tokens_per_second)

    def document(self, part: Column) -> tuple[Column, Column]:
        return F.lit("<|document|>"), F.coalesce(part["pages"], F.lit(1)) * self.tokens_per_page

    def visit(self, part: Column) -> Column:
        """The part as a struct of text and attachment; parts of an unknown or missing type are read as text."""
        text, _ = self.text(part)
        attachment = F.lit(None).cast("struct<type:string,reference:string,tokens:long>")
        for name in ("image", "audio", "document"):
            placeholder, tokens = getattr(self, name)(part)
            found = part["type"] == name
            text = F.when(found, placeholder).otherwise(text)
            attachment = F.when(found, F.struct(part["type"].alias("type"), part["reference"].alias("reference"), tokens.cast("long").alias("tokens"))).otherwise(attachment)
        return F.struct(text.alias("text"), attachment.alias("attachment"))


def text_part(text: Column) -> Column:
    """A turn's plain text as its only content part."""
    part = F.struct(F.lit("text").alias("type"), text.alias("text"), *(F.lit(None).alias(name) for name in ("reference", "width", "height", "seconds", "pages")))
    return F.array(part).cast(PARTS)


def format_conversations(turns: DataFrame, visitor: PartVisitor = PartVisitor(), learned_role: str = "assistant", conv_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role", parts_col: str = "parts") -> DataFrame:
    """One training text per conversation.

    Returns ``conv_col``, formatted (the text), turns and attachments. turns has
    the start of each turn in the text and, for turns of ``learned_role``,
    where the characters under the loss mask start and end (code points, the
    end exclusive). attachments are in the order of their placeholders.

    Turns without a number come first. Those that share a number are ordered
    by role and text. A null role, text or list of parts is empty; turns
    without a conversation form one of their own. Turns are written before
    they meet, so that a conversation's task only joins them.
    """
    parts = F.transform(F.coalesce(F.col(parts_col), F.array().cast(PARTS)), visitor.visit)
    role = escape(F.coalesce(F.col(role_col), F.lit("")))
    written = (turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), role.alias("role"),
                            (F.coalesce(F.col(role_col), F.lit("")) == learned_role).alias("learned"), parts.alias("parts"))
               .select("conv", "turn", "role", "learned", F.array_join(F.transform("parts", lambda p: p["text"]), "").alias("text"),
                       F.filter(F.transform("parts", lambda p: p["attachment"]), lambda a: a.isNotNull()).alias("attachments")))
    head = F.length("role") + len(TURN) + len(TEXT)
    in_order = Window.partitionBy("conv").orderBy("turn", "role", "text")
    size = head + F.length("text") + len(END)
    placed = written.withColumn("place", F.row_number().over(in_order)).withColumn(
        "start", F.sum(size.cast("long")).over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - size)
    begin = F.col("start") + head
    turn = F.struct("start", F.when(F.col("learned"), begin).alias("loss_start"), F.when(F.col("learned"), begin + F.length("text")).alias("loss_end"))
    whole = F.concat(F.lit(TURN), "role", F.lit(TEXT), "text", F.lit(END))
    gathered = placed.groupBy("conv").agg(F.sort_array(F.collect_list(F.struct("place", whole.alias("whole"), turn.alias("turn"), "attachments"))).alias("all"))
    return gathered.select(F.col("conv").alias(conv_col), F.array_join(F.transform("all", lambda t: t["whole"]), "").alias("formatted"),
                           F.transform("all", lambda t: t["turn"]).alias("turns"), F.flatten(F.transform("all", lambda t: t["attachments"])).alias("attachments"))


def _pieces(formatted: Column) -> Column:
    """Each turn of a formatted text, from its role on."""
    return F.slice(F.split(formatted, re.escape(TURN)), 2, 2**30)


def read_turns(formatted: Column) -> Column:
    """The roles and texts in a formatted text, as an array of structs; placeholders stay as they are."""
    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, TEXT, 1)
        text = F.substring_index(F.substring_index(piece, TEXT, -1), END, 1)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(_pieces(formatted), turn)


def read_learned_text(formatted: Column, turns: Column) -> Column:
    """All text under the loss mask, one after the other, without escapes."""
    def learned(piece: Column, turn: Column) -> Column:
        before = turn["start"] + len(TURN)
        text = F.substring(piece, (turn["loss_start"] - before + 1).cast("int"), (turn["loss_end"] - turn["loss_start"]).cast("int"))
        return F.coalesce(unescape(text), F.lit(""))

    return F.array_join(F.zip_with(_pieces(formatted), turns, learned), "")
