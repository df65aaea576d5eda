"""Movie analyses, implemented as DataFrame transformations."""
