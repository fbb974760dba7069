"""Payables and receivables extracts and the transformations used to build them."""
