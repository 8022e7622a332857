"""Chained price indices on Spark.

From panels of month-on-month price ratios ("links") this package computes
quarter-on-quarter and year-to-date indices and the steps behind them:
calendar keys, duplicate resolution, period alignment, pivots, running
products and sums. Around the index core it offers the feed work a price
statistics team runs on the same data: latest-value panels, revision
histories, quality checks, exchange-rate and trade indicators, incremental
and streaming maintenance of index tables.

Everything is a lazy DataFrame transformation built from native Spark
expressions, so Catalyst prunes, pushes down and code-generates the whole
plan; the caller owns the session and decides where results are stored.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
