"""Reports and runnable jobs over a folder of clinical tables."""
