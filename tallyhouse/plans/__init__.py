"""Batch jobs that write data: loads, mart refreshes, maintenance and deliveries."""
