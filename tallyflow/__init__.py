"""tallyflow: activity and structure jobs on Spark DataFrames.

Plain functions from DataFrames to DataFrames, grouped by concern:

* ``functions``  - column expressions shared by the parsers (Java-style trim
  and split, text-to-NULL rules, digit-string buckets).
* ``sources``    - scans of text files and parsed record tables, and the
  text sinks (tab-separated counts, word reports, file compaction).
* ``operators``  - the data work: trade counts with skew-safe two-stage
  aggregation, token counts and top-k, follow-graph feeds, undirected graph
  traversal, binary-tree numbering and path-log change feeds.
* ``plans``      - whole queries over a folder of tables, and the jobs that
  read, validate, compute and write.
* ``streaming``  - Structured Streaming versions that survive restarts.
"""

__version__ = "0.1.0"
