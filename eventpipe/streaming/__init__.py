"""Structured Streaming sinks, run options and the streaming forms of the jobs."""
