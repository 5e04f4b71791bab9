"""Writers for series, metadata, bounds and episode tables."""
