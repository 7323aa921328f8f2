"""Structured Streaming jobs.

Each `start_*` function takes a workspace and streaming DataFrames and returns the running query. Its
`stream_*` counterpart replays the logged traffic through the same query and returns the resulting table.
Every query resumes from its checkpoint in the workspace without data loss or duplicates.
"""
