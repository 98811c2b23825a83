"""Sinks: catalog reports written as CSV, JSON Lines or text part files."""
