"""tidemark: last-write-wins change-log processing on Apache Spark.

The change log is an append-only table of writes.  Each write belongs to a
register ``(user_id, app, key)``; the register's current value is the write
with the highest ``id``.  The package answers sync requests against that log,
compacts superseded history, migrates legacy exports into it and derives
reports and snapshots from it, all as Spark DataFrame jobs.

Subpackages:

* ``sources``   - explicit-schema readers for the log, the user directory,
  request archives and legacy exports.
* ``functions`` - column expressions and the small per-row JSON helper.
* ``operators`` - DataFrame-to-DataFrame building blocks.
* ``plans``     - named jobs over a folder of tables: ``job(spark, data_dir)``.
* ``streaming`` - Structured Streaming versions of the sync and log jobs.
"""

__version__ = "0.1.0"
