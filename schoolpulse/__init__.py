"""schoolpulse: engagement analytics for a school social-polling app on Spark.

Raw app tables (accounts, check-ins, classes, question sets, votes, the point
ledger, payments, promotions, withdrawals) go in; derived tables, engagement
reports, cohort tests and user segments come out, all as lazy DataFrame plans.

Subpackages:

* ``sources``   - declared raw schemas, readers and table publishing.
* ``functions`` - column expressions (JSON list text, provinces, point arrays).
* ``operators`` - reusable distributed operators (quantiles, histograms,
  correlation, ranking, sampling, hypothesis tests, clustering).
* ``plans``     - the jobs: table builds, reports, cohorts, segmentation,
  text categorisation, profiling and the daily refresh.
* ``streaming`` - incremental daily counters over streamed raw rows.
"""

__version__ = "0.1.0"
