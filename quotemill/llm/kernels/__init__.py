"""NumPy and Arrow kernels that process one block of documents or one shard at a time."""
