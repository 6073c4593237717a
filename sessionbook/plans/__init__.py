"""Batch jobs. Each reads an input folder and publishes atomically to a warehouse."""
