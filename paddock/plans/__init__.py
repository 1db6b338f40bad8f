"""The analyses and jobs users run.

* ``results``    the core analyses over a named results table
* ``stats``      strike rates, earnings, careers, per-year breakdowns
* ``quality``    repeated lines, quarantine counts, ambiguous names, dedup
* ``ingest``     raw lines split, admitted, named and ingested
* ``jobs``       raw-file tallies and text reports
* ``approx``     sketches: distinct counts, quantiles, leaderboards
* ``network``    components of the partnership graph
* ``ratings``    Plackett-Luce horse ratings
* ``models``     win probability and finishing order models
* ``warehouse``  every analysis over a folder of Parquet tables
* ``reference_sql``  DuckDB statements of what the analyses return
"""
