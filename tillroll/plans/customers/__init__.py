"""Purchase volume, retention and activity metrics for known customers."""
