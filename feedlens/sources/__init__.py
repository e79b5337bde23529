"""Sources and sinks: declared schemas, table loading, CSV files, the post store and upserts."""
