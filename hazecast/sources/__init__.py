"""Sources and sinks: input tables, file trees, gzip CSV files and stored result tables."""
