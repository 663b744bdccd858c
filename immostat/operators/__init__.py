"""DataFrame transforms of the property-market jobs."""
