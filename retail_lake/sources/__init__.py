"""Sources and sinks: raw tables, CSV files, landed upload lines and catalog tables."""
