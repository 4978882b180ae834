"""Table operators: lake storage and purge, listing reports, outcomes, the run ledger and the API log."""
