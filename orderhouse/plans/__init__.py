"""Jobs over a folder of input tables.

Each public job takes ``(spark, folder)``: ``folder`` holds the raw tables
(``order_messages``, ``bronze_lines``, ``backfill_rows``,
``consumer_offsets``) as ``<name>.parquet``.  Intermediate tables go to a
run-scoped lake under the session's shared checkpoint folder.
"""
