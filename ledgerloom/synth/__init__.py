"""Distributed generators of labelled test feeds. Every random choice is a hash of a seed and a
row key, so the rows do not depend on partitioning."""
