"""Batch jobs, grouped by domain.

A job takes `(spark, data_dir)`, reads the source tables and returns its result. Jobs that publish
files also take an `output` path. The logic is implemented as DataFrame transformations alongside
each job, which accept invoice lines from any source.
"""
