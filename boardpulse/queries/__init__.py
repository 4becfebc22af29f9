"""Named queries: each takes a SparkSession and the forum data directory and returns a DataFrame.

All other arguments have defaults. Queries that run a job use a new store in the shared checkpoint
directory and never modify the input directory.

If a query can be expressed in plain SQL, its reference SQL is defined as a constant below it.
That SQL targets DuckDB and is written for clarity rather than scale. The tests compare the results.
"""
