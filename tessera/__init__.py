"""tessera: event-table analytics on Spark DataFrames.

The library merges stays into visits, raises fraud alerts, matches
transaction sequences, counts words, joins and aggregates records,
replays partitioned logs and tracks consumer offsets, and applies bulk
mutations to wide-column and primary-key tables.  Every job is a plain
DataFrame or Structured Streaming plan; see README.md for the catalogue.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
