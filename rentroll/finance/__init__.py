"""Financial performance: net operating income (NOI), budgets, collections, peers and the review queue."""
