"""DataFrame-to-DataFrame building blocks; each takes and returns Spark DataFrames."""
