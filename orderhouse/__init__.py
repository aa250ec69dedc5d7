"""orderhouse: a Spark-native lakehouse for restaurant order lines.

Order lines arrive as JSON topic records, as an existing bronze table and as a
CSV export.  The library cleans and deduplicates them through bronze, silver
and gold tables, builds a star schema (date, minute and product dimensions
plus an order-line fact), checks the warehouse keys, loads a JDBC warehouse
and answers sales questions on top.  Every step is a DataFrame (or Structured
Streaming) transformation that Catalyst plans; nothing runs row by row in
Python.
"""

__version__ = "0.1.0"
