"""Feature selection, regression models, tuning and evaluation."""
