"""Column helpers shared by all models: money, blanks, hashed keys, ratios and time."""

from tillroll.functions.columns import (
    blank_to_null,
    cents_to_dollars,
    day_of,
    elapsed,
    month_of,
    ntz_literal,
    rate,
    typed,
    round_half_up_long,
    safe_ratio,
    surrogate_key,
    NULL_KEY_SENTINEL,
)

__all__ = [
    "blank_to_null",
    "cents_to_dollars",
    "day_of",
    "elapsed",
    "month_of",
    "ntz_literal",
    "rate",
    "typed",
    "round_half_up_long",
    "safe_ratio",
    "surrogate_key",
    "NULL_KEY_SENTINEL",
]
