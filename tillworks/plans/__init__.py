"""Batch pipelines: cleaning, customer profiles, marts, the warehouse and its reports."""
