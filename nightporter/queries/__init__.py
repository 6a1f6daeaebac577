"""Entry points for all jobs and reports: functions of ``(spark, data_dir)`` returning a DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet`` and is never written to. Queries that run
a job give it isolated tables in the session's scratch directory.

Most queries have a DuckDB reference query of the same name alongside them, which defines the
expected result and favours clarity over scalability. The tests compare the two.
"""

from datetime import date

# Default cutoff (exclusive) for the history used to train models and compute baselines.
HISTORY_END = date(2025, 3, 22)
