"""tarmac: explain and predict delays in large operational tables on Spark.

Flight on-time records are the worked example.  The package profiles a wide
table, breaks an outcome down by segment, measures correlations, builds
chart-ready tables, cleans and merges a raw delivery feed, and trains,
evaluates and applies classification and regression models.  Every operator
takes DataFrames and column names and returns a DataFrame, so Catalyst plans
the work and the cluster runs it.
"""

__version__ = "0.1.0"
