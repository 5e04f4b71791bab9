"""Reusable time-series operators: as-of labelling, runs, quality checks, spectra."""
