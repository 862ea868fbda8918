"""Matrix kernels that tasks run on one Arrow batch. Spark handles joins and partitioning; see `matinee.operators`."""
