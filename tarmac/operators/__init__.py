"""Generic DataFrame operators with no flight-specific logic. All of them handle skewed keys."""
