"""seqwatch: keyed sequence matching and change-log decoding on Spark.

Finds ordered patterns (an exit followed by an entry, within a time bound)
per key in event tables and streams, reports the matches and the exits that
timed out, and decodes database change-log messages into typed events.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
