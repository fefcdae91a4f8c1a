"""attendlens: attendance and no-show analytics on Apache Spark.

The library turns raw outpatient scheduling, billing and review feeds into a
slot-grain appointment fact, monthly and per-patient rate marts, a
reconciliation bridge from the naive dashboard rate to the true no-show rate,
a human review queue with an append-only decision ledger, and data-quality
checks that guard publishing.

Layout
------
``sources``    feed schemas, readers and the publishing / ledger sinks
``functions``  column expressions and the business policy constants
``operators``  ``DataFrame -> DataFrame`` building blocks
``plans``      jobs of ``(spark, feed_root)`` that read the feeds and compose
               operators into the published outputs
``streaming``  Structured Streaming variants of the incremental jobs
"""

__version__ = "0.1.0"
