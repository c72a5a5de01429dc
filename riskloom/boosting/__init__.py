"""Gradient-boosted trees: multi-model training in shared Spark passes, and batch inference."""
