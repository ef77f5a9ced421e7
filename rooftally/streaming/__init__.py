"""Streaming jobs that update tables incrementally as files arrive.

Rows can arrive weeks late and must still be processed, so no job has a watermark. Price histories are keyed state in
Spark's state store. All other state is in tables, from which a batch reads only the affected partitions. Commits use
the batch id as the table version, so replaying a batch after a restart is idempotent.
"""
