"""NumPy kernels that run within a single task on a bounded tile or batch. Spark handles partitioning and joins."""
