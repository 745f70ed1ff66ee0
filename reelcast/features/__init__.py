"""Film feature definitions, fitted state and the feature matrix."""
