"""Flow metrics implemented as DataFrame transformations."""
