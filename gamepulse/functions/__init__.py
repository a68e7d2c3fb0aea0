"""Column expressions used by the refinement jobs.

Every function returns a ``Column`` built from Spark's own functions, so the
expressions stay inside whole-stage code generation.
"""
from gamepulse.functions.keys import surrogate_key
from gamepulse.functions.numbers import growth_pct, percent
from gamepulse.functions.text import blank_to_null, parse_int_id, trim_spaces
from gamepulse.functions.times import (epoch_to_date, event_time, hour_start,
                                       timestamp_literal, utc_date)

__all__ = [
    "blank_to_null", "epoch_to_date", "event_time", "growth_pct", "hour_start",
    "parse_int_id", "percent", "surrogate_key",
    "timestamp_literal", "trim_spaces", "utc_date",
]
