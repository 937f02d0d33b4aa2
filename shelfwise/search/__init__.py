"""Similarity search between two vector tables, implemented as a join on cells at any scale.

``neighbors`` is the public API. ``methods`` assigns vectors to cells, ``matching`` deduplicates
them and runs the join, ``tiles`` partitions it into tasks, and ``scoring`` scores each task's pairs.
"""
