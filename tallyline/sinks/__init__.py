"""Sinks that publish results to run directories as JSON pair lists."""
