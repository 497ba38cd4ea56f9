"""Streaming jobs that update their results incrementally as records arrive.

None of them uses a watermark: records can arrive weeks late and must never be dropped.
"""
