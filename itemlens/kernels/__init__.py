"""NumPy and Arrow kernels that operators run on a single batch or tile within a Spark task."""
