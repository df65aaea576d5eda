"""Readers for the input tables, catalog CSV, stored API responses and message topics."""
