"""Read raw tables and persist intermediate and published results."""
