"""Readers for the change feeds, commit histories and snapshots of source tables."""
