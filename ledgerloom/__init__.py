"""ledgerloom: audited analytical tables from dirty transaction feeds, on stock Apache Spark.

The library turns delivered card-and-account transactions into a clean fact table, keeps a
Type 2 customer dimension, and reconciles what was stored against the sources' control totals.

Layout:

* ``functions``  column expressions (date parsing, currency conversion, surrogate keys)
* ``operators``  ``DataFrame -> DataFrame`` building blocks (validation, deduplication,
  enrichment, slowly changing dimension, reconciliation, reports)
* ``sources``    readers and writers (JSON Lines, manifests, partitioned tables, publishing)
* ``plans``      composed jobs that read the input tables and run the operators end to end
* ``streaming``  Structured Streaming versions of the ingest, upsert and dimension jobs
* ``synth``      distributed generators of labelled test feeds
"""

__all__ = ["config", "schemas", "session"]
