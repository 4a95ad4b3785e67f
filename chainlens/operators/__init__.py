"""DataFrame-to-DataFrame jobs over the chain tables."""
