"""Scalar column expressions.

All helpers return a ``Column`` built from built-in Spark functions, so they stay
inside whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Text that stands for a NULL part in a hashed key, so that (NULL, 'a') and ('', 'a')
# hash differently. The text is the one the widely used surrogate-key convention writes.
NULL_KEY_SENTINEL = "_dbt_utils_surrogate_key_null_"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents_to_dollars(c: ColumnOrName, scale: int = 2) -> Column:
    """Integer cents to an exact decimal number of dollars (NULL stays NULL)."""
    return (_col(c).cast("decimal(20,0)") / F.lit(100)).cast(f"decimal(18,{scale})")


def blank_to_null(c: ColumnOrName) -> Column:
    """Exactly empty text becomes NULL; blanks and other text are kept."""
    return F.nullif(_col(c), F.lit(""))


def surrogate_key(*cols: ColumnOrName) -> Column:
    """Lower-case hex MD5 of the parts joined by '-', each NULL part replaced by a sentinel."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit(NULL_KEY_SENTINEL)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def safe_ratio(num: ColumnOrName, den: ColumnOrName, places: int | None = None) -> Column:
    """num / den, NULL when den is 0 or NULL; rounded half away from zero when places is set."""
    r = F.try_divide(_col(num), _col(den))
    return F.round(r, places) if places is not None else r


_UNIT_SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}


def elapsed(start: ColumnOrName, end: ColumnOrName, unit: str = "second") -> Column:
    """Whole units from start to end, truncated toward zero (negative when end < start).

    Works on TIMESTAMP_NTZ without a time zone: the difference is taken in microseconds.
    """
    return F.timestamp_diff(unit.upper(), _col(start), _col(end))


def day_of(c: ColumnOrName) -> Column:
    """Midnight of the value's day, as TIMESTAMP_NTZ (independent of the session zone)."""
    return _col(c).cast("date").cast("timestamp_ntz")


def month_of(c: ColumnOrName) -> Column:
    """First day of the value's month, as DATE."""
    return F.trunc(_col(c).cast("date"), "month")


def round_half_up_long(c: ColumnOrName) -> Column:
    """Round an exact decimal to a whole number, halves away from zero, as BIGINT."""
    return F.round(_col(c), 0).cast("bigint")


def rate(num: ColumnOrName, den: ColumnOrName, places: int | None = None) -> Column:
    """num / den as a double, NULL on a zero or NULL divisor.

    Both sides are taken as decimal(24,4) (money has two places, counts none), so the
    quotient is exact to 14 places; with ``places`` it is rounded half away from zero
    before it becomes a double, so rounding never sees binary noise.
    """
    q = F.try_divide(_col(num).cast("decimal(24,4)"), _col(den).cast("decimal(24,4)"))
    if places is not None:
        q = F.round(q, places)
    return q.cast("double")


def typed(df, schema: str):
    """Select and cast columns to a declared ``name type, ...`` list, in that order."""
    cols = []
    for part in _split_schema(schema):
        name, _, typ = part.strip().partition(" ")
        cols.append(F.col(name).cast(typ.strip()).alias(name))
    return df.select(*cols)


def _split_schema(schema: str) -> list[str]:
    parts, depth, cur = [], 0, ""
    for ch in schema:
        if ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append(cur)
            cur = ""
        else:
            cur += ch
    if cur.strip():
        parts.append(cur)
    return parts


def ntz_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal from a naive ``datetime`` (or ISO text), independent of any time zone.

    A Python datetime passed to ``lit`` becomes a zoned timestamp converted through the
    session zone; going through ISO text keeps the wall clock exactly.
    """
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")


#: Every character that Unicode counts as white space.
WHITE_SPACE = r"[\x09-\x0D\x85\pZ]"


def single_blanks(c: ColumnOrName, blank: str = " ") -> Column:
    """Text without outer white space and with each inner run of it, of any kind, as one ``blank``."""
    trimmed = F.regexp_replace(_col(c), f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")
    return F.regexp_replace(trimmed, f"{WHITE_SPACE}+", blank)
