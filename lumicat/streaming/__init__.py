"""Streaming jobs over listings that arrive continuously.

Every job reads listings with Structured Streaming, keeps its progress in a
checkpoint folder and writes each micro-batch's output under a folder named
by the batch id, overwriting only that folder, so a batch replayed after a
failure replaces its own output instead of duplicating it.
"""
