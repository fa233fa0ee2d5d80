"""Analytical queries over the ledger, each of which builds a result DataFrame."""
