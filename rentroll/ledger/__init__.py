"""Accounting: reconciliations, controls, rent billing and month-end journals."""
