"""Incremental and streaming maintenance of candle-derived tables.

State lives in versioned tables (see :mod:`candlewick.sources.store`) so a
stop at any point leaves the last complete commit readable, and every merge
is idempotent, so re-applying a batch or a micro-batch changes nothing.
"""
