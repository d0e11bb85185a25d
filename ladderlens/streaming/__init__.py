"""Streaming jobs that incrementally update tables as files, revisions and facts arrive."""
