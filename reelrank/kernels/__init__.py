"""NumPy kernels for the bounded-size blocks that operators pass to each task."""
