"""Batch jobs that combine sources, operators, models and sinks."""
