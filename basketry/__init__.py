"""Retail basket and cross-sell analytics on Spark.

The package measures how large *anchor* purchases (furniture) drive small
*add-on* purchases and same-day visits to the in-store restaurant:

* ``sources``   - declared schemas, typed table loading, CSV/file helpers, sinks.
* ``functions`` - column helpers: exact rounding, epoch seconds, sized broadcast,
  distributed ranking and prefix sums.
* ``operators`` - the basket model (enriched lines, anchor baskets, add-on window,
  receipt rollup), gold metrics and data-quality checks.
* ``plans``     - dashboard reports and the named jobs that run them over a folder
  of tables, plus the bronze/silver/gold layer builds and exports.
* ``models``    - feature tables, propensity models, evaluation and score reports.
* ``streaming`` - incremental ingest and continuously maintained baskets/metrics.

Every operator is a function from DataFrames to a lazy DataFrame; nothing is
collected to the driver except bounded model statistics.
"""

__all__ = ["config"]
