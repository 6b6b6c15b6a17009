"""DataFrame-in, DataFrame-out operators of the career graph."""
