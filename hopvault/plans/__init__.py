"""Jobs: each reads the source tables under a folder and returns a DataFrame."""
