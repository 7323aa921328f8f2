"""DataFrame transformations. They do not publish outputs, though some materialize intermediate results."""
