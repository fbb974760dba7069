"""Prices and billing patterns derived from charge data."""
