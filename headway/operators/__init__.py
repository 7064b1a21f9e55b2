"""DataFrame-to-DataFrame operators: staging, scoring, measures and checks."""
