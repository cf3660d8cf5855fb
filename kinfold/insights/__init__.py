"""Dashboard reports and search queries over the gold tables."""
