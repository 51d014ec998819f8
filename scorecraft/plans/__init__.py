"""Domain jobs.  Each public job takes (spark, folder) where ``folder`` holds the
landed Parquet tables, and returns the report as a DataFrame.  The ``build_*``
functions take DataFrames, so they compose and can be tested on small rows."""
