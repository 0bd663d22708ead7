"""Structured Streaming jobs.

Every job keeps its progress in a checkpoint folder, so a stopped query restarts where it left
off: file sources remember which files they consumed, stateful operators keep their state in the
state store, and sinks are exactly-once (the file sink commits per batch; ``foreachBatch`` sinks
are written so that replaying a batch gives the same table).
"""
