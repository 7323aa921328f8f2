"""Kernels that the corpus operators run on bounded batches inside Spark tasks."""
