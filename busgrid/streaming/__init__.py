"""Structured Streaming jobs: continuous ingest, feed scanning, sessions and live reports.

Every sink is written from foreachBatch in a way that makes a replayed batch a
no-op (per-batch folders, anti-join merges, date-partition overwrites), so a
restart from the checkpoint neither loses nor duplicates rows.
"""
