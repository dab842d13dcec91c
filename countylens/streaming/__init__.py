"""Structured Streaming jobs that keep tables current as reports arrive.

Every job reads its source with a declared schema, keeps progress in a
checkpoint folder and only appends: through Spark's exactly-once file sink, or
to tables whose readers choose one row per key.  So a restart after a stop or
failure neither loses nor repeats rows.
"""
