"""Structured Streaming jobs: raw ingestion, the event fact from a stream, and the order gate.

Every job keeps its progress in a checkpoint folder, writes through a sink that commits
each micro-batch once, and can run with ``availableNow`` (process what has arrived,
then stop) or continuously.
"""
