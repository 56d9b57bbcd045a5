"""Structured Streaming jobs over incoming Parquet files.

Late data is never dropped, and a job restarted with the same directory resumes from its checkpoint.
"""
