"""Column functions and session SQL functions."""
