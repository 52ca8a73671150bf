"""Sources and sinks: Parquet snapshots and catalog tables, delimited files, JDBC databases, the audit table."""
