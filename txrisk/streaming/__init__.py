"""Structured Streaming jobs over the transaction message feed.

The feed arrives as Parquet files of raw messages (msg_offset, feed_partition,
arrived_at, payload) in a landing folder; every job reads it with a file stream
source, keeps its progress in a checkpoint folder and can be stopped and
restarted without losing or repeating messages.
"""
