"""Preparation of training text at scale: deduplication by exact text, bit
fingerprint, vector and shared passage, repeated-line removal, quality and
language scoring, source mixing, chat formatting and sequence packing.

Nothing else in the library imports this subpackage.
"""
