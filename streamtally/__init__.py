"""Windowed word counts and failed-login detection on Spark.

The package turns message-topic records (text lines, tokens, login log lines)
into windowed counts, routed notifications and operational reports.  Every
operator is a DataFrame-to-DataFrame function, so the same code serves batch
tables and Structured Streaming queries.

Sub-packages:

* ``functions`` - Column expressions: UTF-8 repair, stripping, tokenizing,
  log-line parsing and rendering, time buckets, message templates.
* ``sources`` - readers for topic dumps, Kafka topics, text files and the
  stored result tables.
* ``operators`` - reusable DataFrame operators: record de-duplication,
  windowed counts, per-update expansion, routing, stream time, sessions,
  streaks, connected components, upserts.
* ``plans`` - the named batch queries, each ``(spark, tables_dir) -> DataFrame``.
* ``streaming`` - the checkpointed streaming jobs and their runners.
* ``sinks`` - topic, result-table and outbox writers.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "sinks"]
