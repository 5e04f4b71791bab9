"""Jobs: each reads landed tables from a folder and returns one DataFrame."""
