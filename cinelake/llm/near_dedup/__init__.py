"""Near-duplicate detection by one-permutation MinHash."""
