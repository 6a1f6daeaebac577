"""Structured Streaming jobs that consume the input feeds.

Jobs that report per detection run buffer a run's records until the feed's time has passed the run.
Jobs that accept arbitrarily late data can't use a watermark, and without one state is never
evicted. They keep their state in their output tables instead, where each micro-batch rewrites only
the hourly partitions that changed.
"""
