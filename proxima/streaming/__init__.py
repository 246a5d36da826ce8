"""Structured Streaming versions of the proximity counts and the change-feed rollup."""
