"""Structured Streaming jobs that read from the feed directories.

Feed rows can arrive months late and must still be processed, so no job uses a watermark.
"""
