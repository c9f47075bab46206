"""Structured Streaming versions of the jobs. None uses a watermark, because late data must always be processed."""
