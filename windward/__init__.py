"""windward: fleet sensor telemetry on Spark.

Reads raw wind-turbine readings with their provenance, rejects bad keys and
duplicates, applies physical range rules, fills gaps with per-turbine
medians, summarises each turbine over tumbling periods, scores turbines
against their peers and publishes the results as date-partitioned tables.
Every step is a lazy DataFrame transformation built from Spark's own
functions.
"""

__version__ = "0.1.0"
