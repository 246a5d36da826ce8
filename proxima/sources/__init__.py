"""Readers and writers: raw point lines in, typed points and result files out."""
