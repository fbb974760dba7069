"""Audit checks for missing, duplicate or inconsistent accounting records."""
