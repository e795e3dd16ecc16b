"""Readers and writers: JSON Lines feeds, control manifests, partitioned and published tables."""
