"""Graph analytics: consols with shared shipments, duplicate organisations, sea routes and trading partners."""
