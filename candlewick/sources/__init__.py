"""Readers and sinks: input tables, snapshot files, feature tables, reports and model bundles."""
