"""laneform: Spark jobs for ranked six-lane race data.

The package turns daily fixed-width reports and stored web pages into typed
tables, computes point-in-time form features for every entrant, trains and
applies boosted trees per venue, standardises scores within each race
and backtests single- and multi-leg bets against historical payouts over a
grid of score thresholds.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, windows, joins and aggregations, so that Catalyst plans the work
and the same code runs on a laptop or a cluster.
"""

__all__ = ["jobs"]
