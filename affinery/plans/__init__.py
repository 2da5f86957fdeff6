"""Jobs that chain operators and decide which intermediate results to materialize."""
