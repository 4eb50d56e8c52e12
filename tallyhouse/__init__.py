"""Replicates a web shop's document collections into a warehouse and maintains daily marts."""

__version__ = "0.1.0"
