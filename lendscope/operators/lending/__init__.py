"""Loan and client operators: collections, closed clients and officer assignments."""
