"""Structured Streaming jobs that update tables incrementally as extract files arrive.

No job uses a watermark, so late data is never dropped. Each job processes the available files and
stops. When rerun with the same target, it resumes from its checkpoint and processes only new files.
"""
