"""Column expressions shared by the operators: parsing, time buckets, ratios."""

from perpscope.functions.columns import (
    amount,
    day_start,
    hour_start,
    is_close,
    is_open,
    liquidation_field,
    liquidation_json,
    notional,
    px_dec,
    ratio,
    starts,
    sz_dec,
    to_money,
    utc_date,
)

__all__ = [
    "amount", "day_start", "hour_start", "is_close", "is_open",
    "liquidation_field", "liquidation_json", "notional", "px_dec", "ratio",
    "starts", "sz_dec", "to_money", "utc_date",
]
