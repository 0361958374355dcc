"""Skew-tolerant building blocks that keep work evenly distributed when the data has hot keys."""
