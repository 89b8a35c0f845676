"""Ids in few bytes while rows move between tasks.

Most ids are UUIDs, written as 36 characters that do not compress. Shuffles take up less than half
the room when these travel as 16 bytes. Other text keeps its bytes, and every id is restored exactly.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UUID = r"^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\z"


def short_id(c: Column) -> Column:
    """16 bytes for a lower-case UUID, the text's own bytes for others; equal only for equal ids.

    Texts of 16 bytes and more end with a zero byte, so that none has the length of a UUID.
    """
    text = c.cast("binary")
    other = F.when(F.octet_length(c) < 16, text).otherwise(F.concat(text, F.lit(b"\0")))
    return F.when(c.rlike(_UUID), F.unhex(F.replace(c, F.lit("-"), F.lit("")))).otherwise(other)


def id_text(c: Column) -> Column:
    """The id that ``short_id`` made shorter."""
    size = F.octet_length(c)
    uuid = F.regexp_replace(F.lower(F.hex(c)), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")
    return F.when(size == 16, uuid).when(size < 16, c.cast("string")).otherwise(F.substring(c, F.lit(1), size - 1).cast("string"))


def id_columns(df: DataFrame) -> list[str]:
    """The text columns named like ids."""
    return [name for name, kind in df.dtypes if name.endswith("_id") and kind == "string"]


def with_short_ids(df: DataFrame, *names: str) -> DataFrame:
    """``df`` with the named ids, or all, made short."""
    return df.withColumns({name: short_id(F.col(name)) for name in names or id_columns(df)})


def with_id_texts(df: DataFrame, *names: str) -> DataFrame:
    """``df`` with the named short ids as text again; columns that it lacks are passed over."""
    return df.withColumns({name: id_text(F.col(name)) for name in names if name in df.columns})


def moved_short(df: DataFrame, move: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``move(df)``, a step that shuffles rows and looks at ids for equality only, done with short ids."""
    names = id_columns(df)
    return with_id_texts(move(with_short_ids(df, *names)), *names) if names else move(df)
