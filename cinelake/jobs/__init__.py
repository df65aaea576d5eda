"""Batch jobs that write to caller-specified output locations."""
