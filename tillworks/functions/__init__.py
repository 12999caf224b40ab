"""Shared column expressions for monetary amounts, timestamps and JSON records."""
