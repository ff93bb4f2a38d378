"""matchform: match-history analytics on Spark.

Builds labelled "form" features for two-sided matches (each side's goals and
shots on target over its previous five matches), trains and selects MLlib
models that predict whether a match has more than 2.5 goals, scores requests
and fixtures in batch or as a stream, and reports on the match feed and the
scoring service's request log.  Every job is a DataFrame plan; nothing loops
over teams or collects a table to the driver.
"""

__version__ = "0.1.0"
