"""Customer transaction ledger analytics on Spark.

The library decodes logs of JSON money transfers, keys them by customer,
folds each customer's transfers into a running count, gross balance and
last-activity time, publishes those balances as a changelog and as a current
table, and enriches every transfer with its customer's balance. Everything is
expressed as DataFrame / Spark SQL plans, with Structured Streaming versions
that keep per-customer state across micro-batches and restarts.

Modules:

- ``functions``: Column expressions (lenient JSON field coercion, ISO-8601
  time text, 32-bit wrapping).
- ``sources``: readers for log tables and log streams, and the ordered replay
  of a landed log.
- ``operators``: DataFrame -> DataFrame building blocks (decode, running state,
  balances, enrichment, changelog compaction, encoding).
- ``plans``: end-to-end batch jobs taking ``(spark, data_dir)``.
- ``streaming``: Structured Streaming jobs with checkpointed restarts.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "session"]
