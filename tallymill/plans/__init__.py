"""DataFrame transformations, one module per domain, independent of input and output locations."""
