"""Structured Streaming jobs for incoming transfers.

No job sets a watermark: transfers can arrive up to a month late, and none may be dropped.
"""
