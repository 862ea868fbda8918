"""Fitted models that are saved and loaded as tables, and the recommenders built on them."""
