"""Batch jobs. Each writes its data before recording progress, so it is safe to rerun."""
