"""Structured Streaming jobs that incrementally update published tables as files arrive in a directory.

Each `start_*` function returns a running query. Its checkpoint is stored under the output location,
so restarting with the same output resumes where it stopped.
"""
