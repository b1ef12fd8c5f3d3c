"""Financial, leasing and maintenance analytics for rental housing portfolios, on Apache Spark."""

from rentroll.clock import Clock
from rentroll.operators.selection import Selection
from rentroll.plans.portfolio import Portfolio
from rentroll.sources.warehouse import Warehouse

__all__ = ["Clock", "Portfolio", "Selection", "Warehouse"]
