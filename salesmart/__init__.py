"""salesmart: curate raw marketplace exports into bronze, silver and gold layers on Spark.

The library is a set of ``DataFrame -> DataFrame`` functions built from Spark's own
expressions, plus small jobs that read exports, write layer tables and build the gold
customer mart. Nothing here collects data to the driver; every step runs as a Spark plan.

Subpackages:

* ``salesmart.functions`` - column expressions: missing-value tokens, strict and lenient
  timestamp parsing, money parsing, whole-day differences, ZIP and category clean-up.
* ``salesmart.sources`` - reading exports (Parquet or CSV), the layered warehouse with
  atomic table replacement, and the JDBC sink.
* ``salesmart.operators`` - curation (first row per key), order lines, the customer mart
  and its parts, top-k reports, data-quality checks and audits.
* ``salesmart.plans`` - the jobs: bronze landing, silver refresh, gold build, the full
  refresh and the SQL report over the gold table.
"""

__version__ = "0.1.0"
