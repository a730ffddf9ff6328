"""Column-level helpers: text parsing, calendar features, rounding, labels."""
