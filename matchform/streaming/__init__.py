"""Structured Streaming jobs: scoring, feed upserts, live form and counts.

Each job reads landed files as a stream, keeps its progress in a checkpoint
folder and writes idempotently per micro-batch, so a stopped job restarted
on the same checkpoint neither loses nor repeats rows.
"""
