"""DataFrame transformations. Some persist intermediate results to the shared directory (see ``session``)."""
