"""perpscope: trade-fill analytics for a perpetual-futures exchange, on Spark.

The library turns raw exchange fills into daily rollups, trader profiles,
smart-money signals, leaderboards, distribution reports and trader clusters.
Every operator is a function from DataFrames to a DataFrame, so the work is
planned by Catalyst and runs distributed; ``perpscope.jobs`` wires the
operators to a folder of Parquet tables.
"""

__version__ = "0.1.0"
