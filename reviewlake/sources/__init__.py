"""Sources and sinks: tables, raw JSON Lines, landing, catalog, writers."""
