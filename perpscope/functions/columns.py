"""Built-in column expressions; everything here stays inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from perpscope.schema import (
    AMOUNT_TYPE,
    DAY_MS,
    HOUR_MS,
    LIQUIDATION_SCHEMA,
    MONEY_OUT,
    PX_TYPE,
    SZ_TYPE,
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _exact(c: str | Column, kind: T.DecimalType) -> Column:
    """Decimal text as ``kind``, NULL when it is no number.  A number that
    does not fit raises an error: as NULL it would leave every sum unnoticed."""
    text = _col(c)
    number = F.abs(text.try_cast("double")) < float("inf")
    too_large = F.raise_error(F.concat(F.lit(f"does not fit {kind.simpleString()}: "), text)).cast(kind)
    return F.coalesce(text.try_cast(kind), F.when(number, too_large))


def px_dec(c: str | Column = "px") -> Column:
    """Price text as an exact decimal (NULL when unparsable)."""
    return _exact(c, PX_TYPE)


def sz_dec(c: str | Column = "sz") -> Column:
    """Size text as an exact decimal (NULL when unparsable)."""
    return _exact(c, SZ_TYPE)


def notional(px: str | Column = "px", sz: str | Column = "sz") -> Column:
    """Exact ``px * sz`` as ``decimal(38,16)``."""
    return px_dec(px) * sz_dec(sz)


def amount(c: str | Column) -> Column:
    """PnL or fee text as a decimal; NULL, empty or unparsable text is 0."""
    return F.coalesce(_exact(c, AMOUNT_TYPE), F.lit(0).cast(AMOUNT_TYPE))


def to_money(c: str | Column) -> Column:
    """Cast a decimal sum to the reported ``decimal(38,10)``."""
    return _col(c).cast(MONEY_OUT)


def day_start(c: str | Column = "time") -> Column:
    """UTC day start in epoch milliseconds: ``time - (time mod 1 day)``."""
    t = _col(c)
    return t - F.pmod(t, F.lit(DAY_MS))


def hour_start(c: str | Column = "time") -> Column:
    """The fill's UTC hour as a timestamp."""
    t = _col(c)
    return F.timestamp_millis(t - F.pmod(t, F.lit(HOUR_MS)))


def utc_date(c: str | Column = "time") -> Column:
    """UTC calendar date of an epoch-millisecond time, whatever the
    session time zone."""
    return F.date_from_unix_date(F.floor(_col(c) / F.lit(DAY_MS)).cast("int"))


def starts(c: str | Column, prefix: str) -> Column:
    """Case-sensitive prefix test; NULL text gives false."""
    return F.coalesce(_col(c).startswith(prefix), F.lit(False))


def is_open(c: str | Column = "dir") -> Column:
    return starts(c, "Open")


def is_close(c: str | Column = "dir") -> Column:
    return starts(c, "Close")


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or NULL."""
    n = _col(num).cast("double")
    d = _col(den).cast("double")
    return F.when(d != 0, n / d)


def liquidation_json(c: str | Column = "liquidation") -> Column:
    """Liquidation text in plain JSON form.

    Text that went through CSV quoting arrives wrapped in quotes with every
    inner quote doubled; unwrap it so both forms parse the same way.
    """
    t = F.trim(_col(c))
    quoted = t.startswith('"') & t.endswith('"') & (F.length(t) >= 2)
    inner = F.substring(t, 2, F.length(t) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(t)


def liquidation_field(field: str, c: str | Column = "liquidation") -> Column:
    """One field of the liquidation object, NULL when missing."""
    parsed = F.from_json(liquidation_json(c), LIQUIDATION_SCHEMA)
    return parsed.getField(field)
