"""Report jobs that read raw lines and publish output files. Each module is its own entry point."""
