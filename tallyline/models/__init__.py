"""Models trained on the ledger, each saved with its quality metrics."""
