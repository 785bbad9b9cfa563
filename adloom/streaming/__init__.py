"""Structured Streaming versions of the feed jobs.

Feeds arrive as files; each job reads them with a file stream source and
keeps its state in Spark's checkpointed state store.  Aggregates are
published as a changelog: every micro-batch writes the keys it changed, with
their full current values, into its own ``batch=<id>`` folder.  A replayed
batch (after a restart) overwrites its folder with the same rows, so nothing
is lost or counted twice, and the current table is the newest row per key.
"""
