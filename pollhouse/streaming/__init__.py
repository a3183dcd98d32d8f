"""Structured Streaming jobs that update the warehouse as files land.

These jobs do not use watermarks: the feeds can deliver late and duplicate records after an unbounded delay, and no
row may be dropped or double-counted.
"""
