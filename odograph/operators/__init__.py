"""DataFrame transformations that neither read nor write stored tables."""
