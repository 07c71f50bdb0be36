"""ledgerlens: customer analytics on Spark.

Retail invoice lines go in; cleaned transactions, per-customer recency /
frequency / monetary (RFM) values, quintile scores, rule-based segments,
revenue and cohort reports, BI export tables and Spark ML models for churn,
lifetime value and clustering come out.  Every operator is a function from
DataFrames to a DataFrame, so Catalyst plans the work and it runs wherever the
session runs.

Package layout:

* ``sources``   -- readers and writers: raw lines, landing files, stage
  tables, JDBC, BI export folders.
* ``functions`` -- column expressions shared by operators (date parsing,
  money rounding, segment rules, score formula).
* ``operators`` -- the DataFrame operators (cleaning, RFM, reports, marts,
  statistics, models).
* ``plans``     -- multi-stage jobs built from the operators (full refresh,
  churn / lifetime-value / clustering jobs, chart and export bundles).
* ``streaming`` -- Structured Streaming versions of cleaning, RFM values and
  daily revenue.
"""

__all__ = ["session"]
