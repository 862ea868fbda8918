"""Vectorised kernels that tasks run on a single size-bounded batch of texts or vectors."""
