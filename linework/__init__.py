"""linework: line-oriented text and table analytics on Spark.

Every operator is a DataFrame-to-DataFrame function built from Spark's
built-in column expressions, so Catalyst can push filters and prune columns
down to the scan, and every shuffle is one that the result needs.

Subpackages:

* ``functions``  column expressions shared by the operators (word splitting,
  strict 32-bit integer parsing, document names).
* ``sources``    table and text-folder readers and the tab-separated sink.
* ``operators``  reusable operators: text, relational, ordering, ingest,
  graph, sketches and classification.
* ``plans``      ready-made queries and jobs over the line tables.
* ``streaming``  Structured Streaming versions of the running aggregates.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
