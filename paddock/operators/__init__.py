"""Reusable table steps the analyses are composed of.

* ``partnerships``  wins, partnership keys, counts per key
* ``ranking``       top-k, top-k of distinct values, ranks with ties, top-k
  per group, ties at the top, a global rank without one partition
* ``streaks``       collapsed wins and runs of winning dates
* ``runs``          range segments of long ordered sequences, the fold of
  segment summaries, segmented running totals and numbering
* ``sketches``      mergeable heavy-hitter summaries
* ``graph``         connected components by label propagation
"""
