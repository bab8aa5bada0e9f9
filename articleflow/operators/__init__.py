"""DataFrame-to-DataFrame transformations. None of them read from or write to caller-supplied paths."""
