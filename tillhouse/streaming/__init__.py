"""Structured Streaming jobs over the change feeds.

Each job processes all available files in its feed and stops. When rerun with the same ``lake_dir`` after a clean
stop or a failure, it resumes from its checkpoint without losing or duplicating rows. Late data is never
dropped, and results do not depend on file order or micro-batch boundaries.
"""
