"""Format conversations as training text, with a loss flag on every segment.

A declarative template names the marks around a turn, the roles whose text is learned and
which role may follow which. A finite-state machine over the roles checks the turn order.
The marks consist of ``<...>``; inside texts and role names those characters and the
backslash are written as ``\\l``, ``\\g`` and ``\\b``, so no text can imitate a mark and
every text can be read back.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: In this order; reading back replaces in the opposite order.
_ESCAPES = (("\\", "\\b"), ("<", "\\l"), (">", "\\g"))


@dataclass(frozen=True)
class Template:
    """How turns are marked, which roles are learned and which role may follow which."""

    opening: str = "<turn "
    opened: str = ">\n"
    closing: str = "</turn>\n"
    learned: tuple[str, ...] = ("assistant",)
    #: From the role before ("" at the start) to the roles that may follow.
    order: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )
    last: tuple[str, ...] = ("assistant",)


def escape(text: Column) -> Column:
    for plain, written in _ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescape(text: Column) -> Column:
    for plain, written in reversed(_ESCAPES):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def _turn_order(roles: Column, template: Template) -> Column:
    """Runs the state machine: (role reached, turns read, first turn that broke the order, from 0)."""
    start = F.struct(F.lit("").alias("role"), F.lit(0).alias("read"), F.lit(None).cast("int").alias("broken"))

    def step(state: Column, role: Column) -> Column:
        moves = [(state["role"] == before) & role.isin(*following) for before, following in template.order.items()]
        fits = reduce(or_, moves)
        broken = F.when(state["broken"].isNull() & ~fits, state["read"]).otherwise(state["broken"])
        return F.struct(role.alias("role"), (state["read"] + 1).alias("read"), broken.alias("broken"))

    return F.aggregate(roles, start, step)


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per conversation from rows (conv_id, turn, role, text).

    ``segments`` are the parts of the training text in order, each with its text and whether
    it is learned. ``valid`` tells whether the turn order is allowed and complete,
    ``broken_turn`` which turn broke it first. A null text or role counts as empty. Equal turn
    numbers are ordered by role and text, and repeated rows stay. Rows without a conv_id form
    one conversation. A conversation is one training text, so its turns meet in one row.
    """
    turn = F.struct(
        F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )

    def segments(t: Column) -> Column:
        parts = (
            (F.concat(F.lit(template.opening), escape(t["role"]), F.lit(template.opened)), F.lit(False)),
            (escape(t["text"]), t["role"].isin(*template.learned)),
            (F.lit(template.closing), F.lit(False)),
        )
        return F.array(*[F.struct(text.alias("text"), learned.alias("learned")) for text, learned in parts])

    return (
        turns.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .withColumn("order", _turn_order(F.col("turns.role"), template))
        .select(
            "conv_id",
            F.flatten(F.transform("turns", segments)).alias("segments"),
            (F.col("order.broken").isNull() & F.col("order.role").isin(*template.last)).alias("valid"),
            F.col("order.broken").alias("broken_turn"),
        )
    )


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """The turns (role, text) that a formatted text holds."""

    def turn(part: Column) -> Column:
        head = F.substring_index(part, template.opened, 1)
        return F.struct(
            unescape(F.substr(head, F.lit(len(template.opening) + 1))).alias("role"),
            unescape(F.substr(part, F.char_length(head) + len(template.opened) + 1)).alias("text"),
        )

    parts = F.split(formatted, "\\Q" + template.closing + "\\E")
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def digests(conversations: DataFrame, template: Template = Template()) -> DataFrame:
    """What reading formatted conversations back gives, as counts and SHA-256 digests.

    turns_sha256 covers role, line feed, text, line feed of every turn; loss_sha256 the
    learned text, with loss_chars characters.
    """
    formatted = F.array_join("segments.text", "")
    learned = F.array_join(
        F.transform(F.filter("segments", lambda s: s["learned"]), lambda s: unescape(s["text"])), ""
    )
    return (
        conversations.withColumns({"formatted": formatted, "learned": learned})
        .withColumn("turns", read_turns(F.col("formatted"), template))
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(
                F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256
            ).alias("turns_sha256"),
            F.char_length("learned").cast("long").alias("loss_chars"),
            F.sha2("learned", 256).alias("loss_sha256"),
            F.char_length("formatted").cast("long").alias("formatted_chars"),
            "valid",
        )
    )
