"""Analyses of the clean feeds: customers, web behaviour, sales, products and posts."""
