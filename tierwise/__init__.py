"""Hierarchical classification of support tickets on Spark."""

__version__ = "0.1.0"
