"""Structured Streaming versions of the incremental jobs.

Every job reads files as they land in a folder, keeps its progress in a
checkpoint folder and resumes from it after a stop. Results are exactly-once:
append jobs use Spark's file sink (its commit log drops replayed batches).
Jobs that maintain a table add the changes of each micro-batch to a log that
readers merge, or publish a complete small table per batch; a replayed batch
finds its version there and adds nothing.
"""
