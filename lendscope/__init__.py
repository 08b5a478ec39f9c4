"""Lending, ledger, payment and database-catalog jobs for Apache Spark."""

__version__ = "0.1.0"
