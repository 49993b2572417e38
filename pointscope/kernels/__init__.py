"""Small NumPy routines that run inside Spark tasks, each on a bounded slice of the data."""
