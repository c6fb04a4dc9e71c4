"""Structured Streaming jobs that keep the warehouse up to date as files arrive.

Each `start_*` function takes a landing area to monitor, a warehouse and a `TriggerConfig`, and returns the
running query. When restarted on the same warehouse, the query resumes from its checkpoint.
"""
