"""Output sinks: catalog tables, the ledger of loaded files and the run log."""
