"""carepulse: clinic operations and billing analytics on Apache Spark.

The library loads the raw clinic export (patients, providers, encounters,
diagnoses, billing), audits it for defects, builds a cleaned staging layer
without touching the raw data, and computes revenue, payer, provider,
retention, no-show, risk and utilization reports.  Every operator is a
function from DataFrames to a DataFrame built from Spark's own expressions,
so the same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
