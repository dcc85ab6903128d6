"""DataFrame operators: each takes and returns DataFrames and runs its row work on Spark."""
