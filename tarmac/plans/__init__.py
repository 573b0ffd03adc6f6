"""Query plans: one function per report or job, taking (spark, folder) and returning a DataFrame.

`folder` holds the stored tables (`flight_delays.parquet` and the reference
tables).  Where a result can be stated in plain SQL, the SQL sits beside the
function as a constant named after what it computes; the tests run it in
DuckDB over the same files and compare.
"""
