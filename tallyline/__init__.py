"""Analytics for raw exports of an account-based ledger, written as Spark DataFrame jobs."""

from tallyline.sources.ledger import Ledger

__all__ = ["Ledger"]
