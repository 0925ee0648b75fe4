"""Structured Streaming jobs over the goal record stream.

The stream is any file-based source (Parquet, JSON or CSV records landing in a
folder); every job takes the streaming DataFrame, an output path and a
checkpoint folder, and returns the running StreamingQuery. With the same
checkpoint a stopped job resumes where it left off, without loss or repeats.
"""
