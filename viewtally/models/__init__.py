"""Models trained on historical views. Training uses aggregates and never collects raw views to the driver."""
