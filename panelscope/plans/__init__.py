"""The reports and the models they are built from."""
