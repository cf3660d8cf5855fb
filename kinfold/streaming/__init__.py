"""Structured Streaming jobs that keep tables up to date between daily builds.

Each job takes a stream, a sink and a checkpoint folder, and returns the started query. It keeps
running if given a `trigger_interval` (e.g. "10 minutes"), or processes available data and stops.

Rows can arrive arbitrarily late, so a watermark cannot bound the state store. State is kept in
Parquet tables instead, and every micro-batch write is idempotent.
"""
