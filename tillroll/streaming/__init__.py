"""Streaming jobs that update tables incrementally as lines arrive.

Each job has a `start_...` function that takes a stream and an output directory, and a
`(spark, data_dir)` entry point that processes all available source data and returns the result.
When restarted with the same directory, a job resumes without losing or duplicating lines.

Lines may arrive weeks late and must all be counted, so no job sets a watermark. Running totals are
kept in Spark's state store. History that grows with the input is kept in tables partitioned by day;
each micro-batch reads only the relevant partitions and filters them to its own keys.
"""
