"""Whole jobs: the operator chains from raw messages to the reports, and their table entry points."""
