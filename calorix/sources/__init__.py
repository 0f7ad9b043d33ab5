"""Sources and sinks: captured topic records, the per-second table, positions, JDBC."""
