"""Predefined queries: each function takes `(spark, data_dir)` and returns a DataFrame.

A plan applies operators and jobs to the input tables in a data directory (see `sources.inputs`).
Any output is written to a new directory under `spark.checkpoint.dir`. Plans that can be expressed
in SQL have a matching `*_SQL` constant with the DuckDB query, and the tests compare the results.
"""

# The modules whose public functions are plans.
TOPICS = (
    "feeds",
    "loads",
    "storage",
    "reports",
    "catalog",
    "quality",
    "trends",
    "spatial",
    "clusters",
    "estimates",
    "learned",
    "streams",
)
