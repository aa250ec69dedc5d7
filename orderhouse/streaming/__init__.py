"""Structured Streaming versions of the lakehouse layers.

Each layer reads its input table (or the topic) as a stream, keeps its own
checkpoint, processes what is available and stops, so a rerun handles only
new input exactly once.  State is kept in the checkpoint and never expires
unless a watermark is given, because a line may be re-sent days later.
"""
