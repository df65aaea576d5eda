"""Packing tokenised documents into training sequences by non-negative least squares."""
