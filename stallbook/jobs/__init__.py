"""Batch jobs that write, test and publish data. All jobs can be safely interrupted and rerun."""
