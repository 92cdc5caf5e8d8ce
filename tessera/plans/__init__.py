"""Named jobs: each reads its source tables from a folder and returns the result DataFrame."""
