"""fleetload: Spark DataFrame building blocks for loading, cleansing and reconciling operational data.

The library is a set of functions that take and return DataFrames or Columns, so they compose with
``DataFrame.transform`` and leave planning to Spark's optimizer:

- ``fleetload.functions``: null-safe column expressions for blank detection, lenient parsing and time arithmetic.
- ``fleetload.operators``: set-based table operators: dedupe, change detection, upsert, patch, key assignment,
  ranking at full scale, data-quality rules, skew-aware joins, layout helpers.
- ``fleetload.sources``: files, catalog tables, JDBC databases and the audit table.
- ``fleetload.streaming``: checkpointed file-stream ingest.
- ``fleetload.plans``: ready-made jobs over the recall tables, each taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
