"""Sources and sinks: input tables, the archive, the ledger and the fill store."""
