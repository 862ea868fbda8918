"""Batch jobs. Each takes input tables and an output directory, publishes a release there, and returns that release."""
