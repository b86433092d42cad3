"""Sources and sinks: input tables, the message log, stored tables, the catalog and shared scratch space."""
