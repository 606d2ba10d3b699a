"""hackney: a taxi-trip data mart built from Spark DataFrame operations.

Monthly yellow and green trip feeds and a zone lookup are loaded into a raw
(bronze) layer, cleaned into silver relations, modelled as a star schema
(five dimensions and one trip fact) and queried for demand, revenue, tipping,
duration and route questions.  Every step is a plain function over
DataFrames, so Catalyst plans the whole chain.

Layout:

* ``functions``  column expressions (keys, labels, rounding, time parts)
* ``operators``  reusable DataFrame-to-DataFrame steps (conform, filter, join,
  aggregate, rank)
* ``sources``    readers and writers of feeds, lookups and stored tables
* ``plans``      the silver and gold models and every analytic query
* ``jobs``       end-to-end loads and rebuilds that write tables
* ``streaming``  Structured Streaming versions of the loads
* ``runs``       one callable per query taking ``(spark, source_dir)``
"""

__version__ = "0.1.0"
