"""Column expressions shared by the operators (all JVM-side built-ins)."""

from cardsentry.functions.columns import (
    amount_value,
    batch_ts,
    close_ts,
    full_name,
    open_end,
    same_values,
    seconds_between,
)

__all__ = [
    "amount_value", "batch_ts", "close_ts", "full_name", "open_end",
    "same_values", "seconds_between",
]
