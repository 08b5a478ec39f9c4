"""Batch jobs that write several outputs or keep stored tables up to date."""
