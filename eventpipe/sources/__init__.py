"""Batch tables and streaming sources."""
