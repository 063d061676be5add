"""logweave: keyed record logs and event topics as Spark DataFrame jobs.

The package turns archived topic logs (key, value, topic, partition, offset,
timestamp) and the event tables around them into batch and Structured
Streaming jobs: word counts, latest-value tables, counts that fall when a key
changes its value, log compaction, replay-safe document indexing, and the
video, taxi and social analytics built on the same records.

Modules:
  sources    reading and writing topic logs, feeds, indexes, positions
  functions  column expressions (splitting, JSON checks, byte encodings)
  operators  reusable DataFrame -> DataFrame operators
  plans      end-to-end jobs, each a function of (spark, tables_folder)
  streaming  the same jobs on Structured Streaming
"""

__version__ = "0.1.0"
