"""Sources and sinks: Parquet tables, CSV exports, SQL warehouses and tables that are updated in place."""
