"""Batch and streaming analytics for a movie catalog and its live feed, on PySpark."""
