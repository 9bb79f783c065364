"""Feature recipes and batch jobs for passenger tables, built from the operators, pipeline stages and forest model."""
