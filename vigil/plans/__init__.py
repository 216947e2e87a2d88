"""Jobs over a table folder: each takes ``(spark, folder)`` and returns a DataFrame.

A folder holds one Parquet dataset per table (``<folder>/<table>.parquet``).
Where a job's result can be stated in plain SQL, the module keeps that SQL
beside the job as a constant (``<JOB>_SQL``), written join-then-aggregate over
the raw tables, so the tests can check the Spark plan against an independent
statement of the same result.
"""
