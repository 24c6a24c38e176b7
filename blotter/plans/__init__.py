"""Jobs built from the operators: the warehouse load, audits and reports.

Each public query function takes ``(spark, data_dir)``, reads the Parquet
tables it needs from ``data_dir`` and returns a DataFrame.
"""
