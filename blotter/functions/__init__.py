"""Column-to-column expressions for cleaning incident records.

All are built from ``pyspark.sql.functions`` so they stay in the JVM and in
whole-stage code generation.
"""

from blotter.functions.addresses import street_name
from blotter.functions.clock import (
    clock_label,
    day_part,
    hhmm_hour,
    hhmm_minute,
    three_band_day_part,
    time_key,
)
from blotter.functions.dates import (
    calendar_day_key,
    calendar_day_key_of_text,
    date_part_columns,
    parse_incident_date,
    parse_incident_timestamp,
    weekday_name,
)
from blotter.functions.victims import age_band

__all__ = [
    "age_band",
    "calendar_day_key",
    "calendar_day_key_of_text",
    "clock_label",
    "date_part_columns",
    "day_part",
    "hhmm_hour",
    "hhmm_minute",
    "parse_incident_date",
    "parse_incident_timestamp",
    "street_name",
    "three_band_day_part",
    "time_key",
    "weekday_name",
]
