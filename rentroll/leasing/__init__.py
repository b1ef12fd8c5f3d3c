"""Leasing risk: occupancy, renewals, expirations, delinquency and follow-up actions."""
