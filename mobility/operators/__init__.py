"""DataFrame-to-DataFrame steps: cleaning, aggregation, views, selections and summaries."""
