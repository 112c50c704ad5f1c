"""Change history and point-in-time queries for cost centres and the journal."""
