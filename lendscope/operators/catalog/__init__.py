"""Snapshots of database catalogs: structure, links, source code, documentation and drift."""
