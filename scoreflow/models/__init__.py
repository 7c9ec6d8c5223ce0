"""Boosted-tree models: portable format, training and tuning on Spark, run tracking and the model registry."""
