"""Marketplace order analytics on Spark.

Turns the raw exports of an online marketplace (orders, items, payments, reviews, buyers,
sellers, products and category names) into order-level marts, delivery and review reports,
and low-review classifiers, all as Spark DataFrame jobs.

Subpackages:

- ``sources``: declared schemas, table loading, CSV and table sinks.
- ``functions``: column expressions (timestamp parsing, durations, flags, exact money sums).
- ``operators``: per-order rollups, dimension enrichment, cleaning and quality checks, sketches.
- ``plans``: marts, reports, features, models and the end-to-end batch jobs.
- ``streaming``: incremental versions of the mart and reports over arriving rows.
"""

__version__ = "0.1.0"
