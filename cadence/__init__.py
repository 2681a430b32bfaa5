"""cadence: clustering and artist-graph analytics of a music catalogue on Spark.

The package is organised by role:

* ``cadence.functions`` - column expressions (token parsing, word bags,
  nearest-centre choice, range bucketing) that stay inside Spark's codegen.
* ``cadence.sources`` - readers, validators and writers of the catalogue
  tables and of the comma-text folders the clustering jobs leave behind.
* ``cadence.operators`` - distributed algorithms: exact order statistics,
  k-means, single linkage, connected components, artist popularity, term
  clustering, commonality graph and graph distances.
* ``cadence.plans`` - the named jobs, each a function of ``(spark, tables_dir)``
  that returns a DataFrame.
* ``cadence.streaming`` - Structured Streaming versions of the ingest and
  popularity jobs.
"""

__version__ = "0.1.0"
