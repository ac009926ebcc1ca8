"""Online-shop data jobs on Spark.

The package turns a shop's tables (catalog, accounts, orders and their lines)
and its raw request log into catalog documents, order documents, validated
table changes, priced checkouts and confirmation mail, each as one Spark plan
over whole tables.

Layout:

* ``sources``   -- table schemas and readers, the request log, sinks
* ``functions`` -- column expressions (money text, JSON typing, asset ids,
  skew-safe ranking and dense id assignment)
* ``operators`` -- DataFrame-to-DataFrame building blocks
* ``plans``     -- end-to-end jobs that read a folder of tables
* ``streaming`` -- Structured Streaming versions of the event-driven jobs
"""

__version__ = "0.1.0"
