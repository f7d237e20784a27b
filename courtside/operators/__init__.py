"""DataFrame -> DataFrame operators: features, matchups, seeds, brackets, reports, models."""
