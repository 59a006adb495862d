"""Structured Streaming jobs that incrementally update a stored table as files arrive.

A job processes the available files and returns its table; with `poll_seconds` it runs until it is
stopped. When restarted with the same `output_dir`, it resumes from its checkpoint. There are no
watermarks, because late-arriving lines still count in accounting. State is kept per cell, so it
does not grow with the number of lines.

A job cannot resume with a different plan, threshold or year; use a new `output_dir` instead. To
change a plan while lines keep arriving, send revisions to `stream_plan_revisions`. Prices and
countries are looked up at ingestion time.
"""
