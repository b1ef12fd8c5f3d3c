"""Data quality tests: declarative checks for every layer and consistency audits across marts."""
