"""Fixed schemas and numeric types shared by every operator.

Prices, sizes, PnL and fees arrive as decimal text with at most 8 decimals.
They are parsed into decimals sized so that ``px * sz`` is exact:
``decimal(17,8) * decimal(20,8)`` is ``decimal(38,16)``, which Spark keeps
without rounding.  Sums of notional stay at 16 decimals; reports cast to
``decimal(38,10)`` only at the end.
"""

from __future__ import annotations

from pyspark.sql import types as T

PX_TYPE = T.DecimalType(17, 8)
SZ_TYPE = T.DecimalType(20, 8)
AMOUNT_TYPE = T.DecimalType(28, 8)   # closed PnL, fees, builder fees
MONEY_OUT = T.DecimalType(38, 10)    # every reported money column

DAY_MS = 86_400_000
HOUR_MS = 3_600_000

# The fill table: one row per side of a trade, as stored.
FILL_SCHEMA = T.StructType([
    T.StructField("time", T.LongType()),
    T.StructField("user_address", T.StringType()),
    T.StructField("coin", T.StringType()),
    T.StructField("px", T.StringType()),
    T.StructField("sz", T.StringType()),
    T.StructField("side", T.StringType()),
    T.StructField("dir", T.StringType()),
    T.StructField("start_position", T.StringType()),
    T.StructField("closed_pnl", T.StringType()),
    T.StructField("fee", T.StringType()),
    T.StructField("crossed", T.BooleanType()),
    T.StructField("hash", T.StringType()),
    T.StructField("oid", T.LongType()),
    T.StructField("tid", T.LongType()),
    T.StructField("block_time", T.StringType()),
    T.StructField("fee_token", T.StringType()),
    T.StructField("twap_id", T.LongType()),
    T.StructField("builder_fee", T.StringType()),
    T.StructField("cloid", T.StringType()),
    T.StructField("builder", T.StringType()),
    T.StructField("liquidation", T.StringType()),
])

FILL_COLUMNS = [f.name for f in FILL_SCHEMA.fields]

# Fill keys as the raw archive spells them (camelCase), and their table names.
RAW_TO_TABLE = {
    "startPosition": "start_position",
    "closedPnl": "closed_pnl",
    "feeToken": "fee_token",
    "twapId": "twap_id",
    "builderFee": "builder_fee",
}

LIQUIDATION_SCHEMA = T.StructType([
    T.StructField("liquidatedUser", T.StringType()),
    T.StructField("markPx", T.StringType()),
    T.StructField("method", T.StringType()),
])

# Trader classes assigned by the profile rules.
LIQUIDATOR = "LIQUIDATOR"
HFT = "HFT"
SMART = "SMART_DIRECTIONAL"
RETAIL = "RETAIL"
