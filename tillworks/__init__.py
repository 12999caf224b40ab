"""Batch and streaming analytics for an online shop, built on Spark DataFrames."""
