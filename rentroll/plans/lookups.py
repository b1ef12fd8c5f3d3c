"""Persisted lookup tables that avoid cleaning and shuffling the same data for every load or batch."""

from rentroll.cleaning.facts import LEASE_JOIN_KEYS
from rentroll.plans.portfolio import Portfolio
from rentroll.sources.buckets import BucketedTable
from rentroll.sources.extracts import compute_file_fingerprint
from rentroll.sources.tables import Table


def lease_lookup(portfolio: Portfolio, table: Table) -> BucketedTable:
    """Return a bucketed lookup of the keys that join charges to cleaned leases, rebuilt only when lease files change."""
    lookup = BucketedTable(table, "lease_id")
    fingerprint = compute_file_fingerprint(portfolio.raw("leases"))
    if fingerprint not in lookup.batches():
        lookup.replace(portfolio.lease_facts.select(LEASE_JOIN_KEYS), fingerprint)
    return lookup
