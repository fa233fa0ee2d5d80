"""Batch jobs that build, update or export stored tables."""
