"""Postings and accounts: accounting system export, turnovers, tax and chart of accounts audits."""
