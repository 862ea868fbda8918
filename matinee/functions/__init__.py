"""Column expressions for text, time, hashing, the rating scale, vectors and statistics."""
