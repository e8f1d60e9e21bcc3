"""Consolidation and analytics jobs for an executive-placement platform on Spark.

Subpackages:

* ``functions`` - column expressions (key casts, contact rules, text cleaning).
* ``operators`` - DataFrame-in, DataFrame-out jobs: merges, keyed writes,
  integrity checks, finance and activity analytics, search.
* ``sources`` - table reading with declared schemas, and a versioned table
  store that publishes many tables in one switch.
* ``plans`` - the named queries, each reading its tables from a folder.
* ``streaming`` - exactly-once consumers of the webhook inbox.
"""

__version__ = "0.1.0"
