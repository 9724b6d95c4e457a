"""Structured Streaming jobs over lines of text.

Each ``start_`` function takes a streaming DataFrame with a ``line`` column and writes its results
and checkpoint under one ``output`` folder. When restarted on the same folder, it resumes from the
checkpoint with exactly-once semantics, provided the source is replayable, as file sources are.
"""
