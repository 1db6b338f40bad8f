"""paddock: horse-racing results analytics on Spark.

Every analysis is a lazy ``DataFrame -> DataFrame`` function built from Spark's
own expressions, so Catalyst prunes the columns that are read and plans
partial aggregation on its own.

Layout:

* ``paddock.functions``  column expressions (trimming, line splitting, prizes)
* ``paddock.sources``    readers and writers (results tables, raw lines, tallies,
  text reports)
* ``paddock.operators``  reusable table steps (partnerships, top-k, streaks,
  global ranks, sketches, connected components)
* ``paddock.plans``      the analyses and jobs users run
* ``paddock.streaming``  the same analyses kept up to date over the live feed
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
