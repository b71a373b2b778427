"""Structured Streaming jobs over arriving activity-log files.

Every job reads log files from a folder as a stream, keeps its progress and state in a
checkpoint folder, and writes to a target folder so that a stopped job restarts where
it left off without repeating or skipping input:

* row-level outputs (staging, deduplication, the fact) are appended exactly once, by
  the file sink's commit log or by idempotent ``foreachBatch`` writes;
* counts that late rows may still change are kept in the state store without a watermark,
  and each micro-batch writes the counts it changed; readers take the newest of each;
* sessions, which late rows can join, are written as complete snapshots, each in a new
  folder under its batch id; readers take the newest attempt of the newest batch.
"""
