"""Maintenance operations: service levels, workload, backlog, cost, repeat repairs and vendors."""
