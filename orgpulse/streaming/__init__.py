"""Structured Streaming jobs over archive lines arriving file by file.

Every job keeps its progress in a checkpoint folder, so it can be stopped and
restarted at any point without losing or repeating a line.  Results that are
updated in place (counters, leaderboards, hourly windows) are written by
``foreachBatch`` into a partition named after the micro-batch id with dynamic
overwrite: a batch that is replayed after a failure overwrites its own output,
and readers take the newest version of each key.
"""
