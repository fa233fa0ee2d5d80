"""Skew-resistant DataFrame operators that keep partitions balanced on data with hot keys."""
