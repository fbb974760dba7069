"""Structured Streaming jobs that incrementally update exports, totals and alerts.

Each ``start_...`` function starts a query on any stream with a source table's schema. Its ``stream_...`` counterpart
replays the static table through that query and returns the stored result. No job uses a watermark, because postings can
arrive months late and none may be dropped.
"""
