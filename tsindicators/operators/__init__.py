"""DataFrame operators: keyed windows, indicator transforms, quality checks,
vintage reconciliation, reporting views and approximate summaries."""
