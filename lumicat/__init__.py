"""lumicat: a Spark engine for cataloguing and deduplicating media libraries.

It indexes listed objects by SHA-256, dates them from EXIF or modification
time, finds exact duplicates, chooses one canonical location per content,
plans and applies reversible layouts to a table of stored objects, and
writes catalog reports. Every operator is a function from DataFrames to
DataFrames; only sources and sinks touch storage.
"""

__version__ = "0.1.0"
