"""Sources and sinks: input tables, topics, Parquet tables and SQL databases."""
