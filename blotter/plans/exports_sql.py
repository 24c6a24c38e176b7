"""Reference SQL (DuckDB dialect) for exports."""

from blotter.plans.status_sql import CURRENT
from blotter.schema import DOUBLE_COLUMNS, LONG_COLUMNS, SOURCE_COLUMNS


def _field(name: str) -> str:
    digits = {"area": 2, "time_occ": 4, "rpt_dist_no": 4}.get(name)
    if digits:
        return f"CASE WHEN {name} >= 0 THEN printf('%0{digits}d', {name}) ELSE CAST({name} AS VARCHAR) END"
    if name in LONG_COLUMNS:
        return f"CAST({name} AS VARCHAR)"
    if name in DOUBLE_COLUMNS:
        return f"CASE WHEN isfinite({name}) THEN regexp_replace(CAST({name} + 0.0 AS VARCHAR), '\\.0$', '') END"
    return f"""CASE WHEN regexp_matches({name}, '[,"\\r\\n]') THEN '"' || replace({name}, '"', '""') || '"' ELSE {name} END"""


FULL_CSV_EXPORT_SQL = f"""
SELECT dr_no, {" || ',' || ".join(f"coalesce({_field(c)}, '')" for c in SOURCE_COLUMNS)} AS line FROM {CURRENT}"""
