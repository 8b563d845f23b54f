"""tidemark: a layered batch and streaming engine for retail order lines on Spark.

Raw order-line exports (CSV files and a JSON Lines web feed) land in a
landing folder.  tidemark lands them into a bronze layer with per-file
lineage, conforms them into a typed, date-partitioned silver layer and
derives two gold tables: a customer summary with trailing 1, 6 and 12
month order-line counts, and a type 2 history of every order that is safe
to re-run.  Around that job sit audits of the landed files, data-quality
reports and history maintenance jobs.

Every transform is a function from DataFrame to DataFrame built from
Spark's own expressions, so Catalyst can prune, push down and plan the
work; only ``sources`` and ``plans`` touch storage.
"""

__version__ = "0.1.0"
