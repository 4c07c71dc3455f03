"""NumPy kernels that run inside Spark tasks, each on one tile of bounded size."""
