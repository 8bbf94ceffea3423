"""Structured Streaming versions of the conform steps and the run log."""
