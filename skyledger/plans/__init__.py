"""Batch jobs that read a landing zone or stored tables, apply operators and write the results."""
