"""Exact byte-level substring deduplication using sharded suffix arrays."""
