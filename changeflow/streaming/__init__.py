"""Streaming jobs for change feeds. Results are independent of batch boundaries, arrival order, duplicates and restarts.

Changes can arrive arbitrarily late, so no watermark can bound Spark's state store. Jobs persist their
state in Parquet instead, and each micro-batch updates it incrementally without a full rewrite.
"""
