"""Reading, loading and storing tables: stored raw tables, CSV export ingest,
sinks, tables that grow by appends, and typed feature views."""
