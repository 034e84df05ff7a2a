"""Chat transcripts as training text, from a declarative template.

Everything here is Spark SQL functions. A finite-state machine checks the order of
roles, and each turn becomes segments of text that say whether the loss counts them.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written.

    A turn is `start`, role, `middle`, text, `end`. These three are control
    strings; inside roles and texts a backslash after their first character keeps
    them apart, and `unescaped` takes it out again. `learned` names the roles
    whose texts count for the loss. `follows` lists the roles that may come after
    a role, "" being the start of a conversation.
    """

    start: str = "<|start|>"
    middle: str = "<|says|>"
    end: str = "<|end|>"
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )

    def _marks(self) -> tuple[str, str]:
        controls = (self.start, self.middle, self.end)
        firsts = {control[0] for control in controls}
        if len(firsts) != 1 or any(control[1:].count(control[0]) or len(control) < 2 or control[1] == "\\" for control in controls):
            raise ValueError("control strings must begin with one character that they do not repeat")
        return re.escape(firsts.pop()), "|".join(re.escape(control[1:]) for control in controls)

    def escaped(self, text: Column) -> Column:
        """Text without control strings: one more backslash after the first character of each."""
        first, rest = self._marks()
        return F.regexp_replace(text, f"(?<={first})(?=\\\\*(?:{rest}))", r"\\")

    def unescaped(self, text: Column) -> Column:
        first, rest = self._marks()
        return F.regexp_replace(text, f"(?<={first})\\\\(?=\\\\*(?:{rest}))", "")


def valid_order(roles: Column, template: ChatTemplate) -> Column:
    """Whether the machine gets through an array of roles; its state is the last role."""
    moves = F.array(*(F.struct(F.lit(a).alias("state"), F.lit(b).alias("role")) for a, after in template.follows.items() for b in after))

    def step(state: Column, role: Column) -> Column:
        allowed = F.array_contains(moves, F.struct(F.coalesce(state, F.lit("?")).alias("state"), role.alias("role")))
        return F.when(allowed, role)

    return F.aggregate(roles, F.lit(""), step).isNotNull()


def format_chats(conversations: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One row for each conversation: (conv_id, valid, segments, formatted).

    Turns are ordered by turn, then role and text where a turn occurs twice; a
    null turn comes first. Null roles and texts count as empty. A conversation
    whose roles are out of order is formatted as it is and has `valid` false.
    `segments` holds (text, learned) in order; `formatted` is their texts in a
    row. Rows with a null conv_id form one conversation. Other columns are ignored.
    """
    template = template or ChatTemplate()
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.select(
        "conv_id",
        F.struct(
            F.col("turn").alias("turn"), role.alias("role"), text.alias("text"),
            F.concat(F.lit(template.start), template.escaped(role), F.lit(template.middle)).alias("head"),
            template.escaped(text).alias("body"),
        ).alias("row"),
    )

    def segment(words: Column, learned: Column) -> Column:
        return F.struct(words.alias("text"), learned.alias("learned"))

    def segments(row: Column) -> Column:
        def segment(words: Column, learned: Column) -> Column:
            return F.struct(words.alias("text"), learned.alias("learned"))

        return F.array(
            segment(row["head"], F.lit(False)), segment(row["body"], row["role"].isin(*template.learned)), segment(F.lit(template.end), F.lit(False))
        )

    ordered = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("row")).alias("rows"))
    return ordered.select(
        "conv_id", valid_order(F.col("rows.role"), template).alias("valid"), F.flatten(F.transform("rows", segments)).alias("segments")
    ).withColumn("formatted", F.array_join("segments.text", ""))


def read_chats(formatted: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Add what a formatted conversation says: `turns`, (role, text) each, and `learned_text`."""
    template = template or ChatTemplate()
    written = F.slice(F.split("formatted", re.escape(template.start)), 2, 1 << 30)

    def turn(piece: Column) -> Column:
        parts = F.split(piece, re.escape(template.middle))
        text = F.substring(parts[1], F.lit(1), F.length(parts[1]) - len(template.end))
        return F.struct(template.unescaped(parts[0]).alias("role"), template.unescaped(text).alias("text"))

    learned = F.transform(F.filter("segments", lambda s: s["learned"]), lambda s: template.unescaped(s["text"]))
    return formatted.withColumn("turns", F.transform(written, turn)).withColumn("learned_text", F.array_join(learned, ""))


def digest_chats(conversations: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Sizes and digests of formatted conversations, read back from the output of `format_chats`."""
    read = read_chats(format_chats(conversations, template), template)
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned_text").cast("long").alias("loss_chars"), F.sha2("learned_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid",
    )
