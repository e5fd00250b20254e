"""DataFrame transformations that report on incidents, counts, data quality and the run log."""
