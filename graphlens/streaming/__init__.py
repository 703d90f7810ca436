"""Structured Streaming jobs over edge tables that arrive as files.

Every job keeps its progress in a streaming checkpoint and writes its output
idempotently (a micro-batch that is replayed after a stop overwrites its own
output instead of adding to it), so a restarted job neither loses nor
double-counts rows.
"""
