"""Ready-made jobs over the recall tables. Each job is a function ``(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder holding one ``<table>.parquet`` per table. Where a job's result can be stated in plain
SQL, the module keeps that statement beside the job as ``<JOB>_SQL`` (DuckDB dialect, over views named after the
tables), and the test suite checks the job against it.
"""
