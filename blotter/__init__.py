"""blotter: a Spark-native incident-records warehouse.

The library turns flat incident records (as Parquet tables or delivered CSV
feed files) into a star schema: a calendar and a clock dimension, seven
dimensions extracted from the records with surrogate keys by first
appearance, and a factless incident fact.  Around that core it offers
record-cleaning column functions, deduplication and upsert operators for a
feed that re-sends incidents, status-change merging (current status and
type-2 history), key and data-quality audits, reporting queries, and
Structured Streaming jobs for files and status changes that keep arriving.

Everything is expressed with the DataFrame API so Catalyst can prune columns,
push filters into the Parquet scan and plan joins; Python runs only to build
plans.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
