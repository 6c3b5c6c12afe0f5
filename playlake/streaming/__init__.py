"""Structured Streaming jobs that incrementally update a lake's tables.

Data can land weeks or years after a game, so no stream uses a watermark and late rows are never
dropped. Per-game state is kept in Spark's state store. Per-play state would be as large as the
data, so it is stored in Parquet, partitioned by time or by game. A batch lists and reads only the
partitions for its own keys, and small batches are merged into existing files.

Every stream checkpoints to the lake and writes to an idempotent sink. Restarting a stream on the
same lake resumes it without losing or duplicating input.
"""
