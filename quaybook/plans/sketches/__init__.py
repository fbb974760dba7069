"""Approximate queries using mergeable sketches, for cases where an exact result would require a full shuffle."""
