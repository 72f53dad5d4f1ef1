"""lexicount: word-frequency analytics on Spark.

Read corpus lines or count files, split them into raw, space-delimited or
normalised tokens, count and merge word frequencies, rank or group them in a
deterministic order, write word-tab-count results, and synthesise corpora
with known answers -- all as DataFrame jobs that Spark distributes.
"""

__version__ = "0.1.0"
