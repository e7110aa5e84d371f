"""NumPy routines that operators run inside tasks, always on chunks of bounded size."""
