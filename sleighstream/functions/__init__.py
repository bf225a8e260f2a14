"""Column-level helpers: time parsing and bounds, rounding, text, geometry."""
