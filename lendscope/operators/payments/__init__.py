"""Gateway payments: routing, booking, ledger tracing and reconciliation."""
