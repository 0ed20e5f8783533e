"""DataFrame-to-DataFrame models of the trip warehouse, interval reports, feeds and retrieval."""
