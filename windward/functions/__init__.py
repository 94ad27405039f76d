"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it stays inside whole-stage code generation.
"""

from windward.functions.time import (
    ISO_INSTANT_PATTERN,
    bucket_start,
    parse_event_time,
    utc_date,
)
from windward.functions.values import (
    finite_non_negative,
    guarded_zscore,
    non_negative,
    null_outside,
    trim_spaces,
)

__all__ = [
    "ISO_INSTANT_PATTERN",
    "bucket_start",
    "finite_non_negative",
    "guarded_zscore",
    "non_negative",
    "null_outside",
    "parse_event_time",
    "trim_spaces",
    "utc_date",
]
