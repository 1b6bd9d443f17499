"""DataFrame-in, DataFrame-out operators: staging, warehouse, reports, checks, analytics."""
