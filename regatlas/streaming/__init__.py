"""Structured Streaming jobs.

Each `start_*` function takes streaming DataFrames and an output folder, stores its checkpoint in that
folder and returns the running query. Late data is always accepted, so no query uses a watermark.
Every sink is idempotent, which gives exactly-once results across restarts.
"""
