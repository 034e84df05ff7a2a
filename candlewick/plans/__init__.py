"""Composite jobs built from the operators: feature tables, training, scoring, reports."""
