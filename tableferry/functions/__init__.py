"""Column expressions: names, locations, SQL text and row digests."""
