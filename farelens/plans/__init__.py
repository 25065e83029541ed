"""End-to-end jobs over a folder of workload tables, one function per job.

Each job takes ``(spark, folder)``, reads ``<folder>/<table>.parquet`` and
returns a DataFrame. Where a job's result can be stated in plain SQL, the SQL
sits beside it as a module constant and the test suite checks the two agree.
"""
