"""Sources and sinks: stored tables, CSV ingest, table profiles, exports."""
