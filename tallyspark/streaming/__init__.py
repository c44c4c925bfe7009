"""Incremental and streaming curation.

Batches (from a loop of DataFrames or from Structured Streaming's
``foreachBatch``) are merged into a store that keeps, per transaction id,
the winning record and its curated row.  Each batch is written under its own
attempt folder and committed by a marker, so a batch is applied atomically
and a replayed batch changes nothing.
"""
