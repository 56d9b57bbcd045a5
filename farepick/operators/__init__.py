"""DataFrame-to-DataFrame operators: features, history, encoding, sampling, ranking and data checks."""
