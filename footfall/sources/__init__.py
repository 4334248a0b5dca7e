"""Readers and writers: input tables, topics, the lake, the snapshot and incremental tables."""
