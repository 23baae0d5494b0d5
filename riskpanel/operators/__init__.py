"""DataFrame transformations, independent of input locations and report destinations."""
