"""Sales, stock and receivables analytics for a tyre distributor, built on Spark.

Sub-packages:

- ``sources``: declared table schemas, the request-log parser, the product
  import template reader.
- ``functions``: column expressions (lenient numbers, dates, GST arithmetic).
- ``operators``: reusable plan building blocks (top-k per group, distributed
  dense numbering, ordered per-key folds, snapshot upserts).
- ``plans``: reports and listings as DataFrame plans.
- ``jobs``: batch jobs that apply the request log to the stored snapshots.
- ``streaming``: the same computations over tables read as streams.
- ``runs``: standard runs of everything over a folder of stored tables.
"""
