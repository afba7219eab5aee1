"""Jobs and reports that run against a directory of input tables with default parameters.

Each plan is a function that takes a SparkSession and an input directory and returns a DataFrame.
Its tables, streams and checkpoints are written to a new directory under ``spark.checkpoint.dir``,
so a plan never modifies its inputs and is safe to rerun.

Where a plan's result can be expressed in SQL, a constant next to the plan holds a DuckDB reference
query, and the tests compare the two results.
"""
