"""DataFrame -> DataFrame building blocks: cleaning, series windows, statistics."""
