"""Control tables: load configuration parameters and the run ledger."""
