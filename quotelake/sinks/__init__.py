"""Where loaded rows go: an hourly partitioned Parquet table, or a database over JDBC."""
