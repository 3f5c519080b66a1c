"""DataFrame-to-DataFrame operators: dedup, bars, marts, settings and checks."""
