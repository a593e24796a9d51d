"""nightjar: a Spark-native nightly ELT and sales-analytics library.

The library loads the raw tables of a wholesale order system into a staging
store (insert-only, key-checked, one batch per extract date), exports a star
schema, computes monthly revenue marts in exact decimal arithmetic and publishes
the results as files and warehouse tables.  Every step is a lazy DataFrame plan
that Spark distributes; nothing is gathered on the driver.

Layout:

* ``catalog``   - declared schemas, keys, foreign keys, load order, published names
* ``sources``   - parquet / CSV / JDBC readers and writers
* ``functions`` - column expressions (line revenue, month label, names, tokens)
* ``operators`` - reusable relational building blocks (versions, dedup, checks,
                  insert-only loads, ranking, hierarchies, item sets, sketches)
* ``plans``     - business queries composed from operators
* ``streaming`` - Structured Streaming ingestion and tallies
* ``jobs``      - one entry point per job, taking ``(spark, source_dir)``
"""

__version__ = "0.1.0"
