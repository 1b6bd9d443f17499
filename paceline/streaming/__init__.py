"""Structured Streaming loads of landed API files with checkpointed progress."""
