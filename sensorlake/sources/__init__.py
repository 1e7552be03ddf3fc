"""Sources and sinks: table readers, Bronze landing, JSON-lines, Parquet, CSV and SQL sinks."""
