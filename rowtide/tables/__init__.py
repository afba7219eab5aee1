"""Keyed, partitioned tables with atomic commits."""
