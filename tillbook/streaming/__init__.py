"""Structured Streaming jobs that update tables incrementally.

Each job is a class that accepts any stream, such as ``sources.streams.read_folder_stream``. Its
companion function replays a stored table through the job and returns the final result.
"""
