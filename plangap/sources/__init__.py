"""Read the model's source tables and publish results atomically."""
