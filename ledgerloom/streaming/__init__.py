"""Structured Streaming jobs. Each reads its source with a declared schema, keeps its progress
in a checkpoint under the shared work root, and writes every micro-batch so that a replayed
batch id overwrites, never duplicates, its own output."""
