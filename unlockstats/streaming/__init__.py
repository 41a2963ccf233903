"""Incremental loads with Structured Streaming.

Each load reads a landing folder as a file stream with a declared schema,
keeps its progress in a checkpoint and writes through an exactly-once file
sink, so a stopped run restarted from the checkpoint neither loses nor
repeats rows.  ``availableNow`` runs process whatever has landed and stop.
"""
