"""End-to-end jobs that read a directory of input tables and produce a result.

Every job takes a SparkSession and a data directory, and returns a DataFrame. Jobs that write
output also take an ``output_dir``; without one they write to a temporary directory that exists
for the lifetime of the application.

The accompanying ``*_sql`` modules provide independent reference implementations in plain DuckDB
SQL. The tests compare each job's output against its reference query.
"""

# Default year for model training and single-year tables.
BASE_YEAR = 2018

# Months of the following year used for model evaluation.
TRIAL_MONTHS = (1, 2)
