"""Reading, storing and attaching tables."""
