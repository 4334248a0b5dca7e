"""Batch jobs parameterized by source and target paths."""
