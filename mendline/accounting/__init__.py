"""The rule run ledger and its reconciliation with the loader's executions and error logs."""
