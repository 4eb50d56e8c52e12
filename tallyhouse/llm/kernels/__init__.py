"""Vectorised kernels that process one bounded batch of rows inside a Spark task."""
