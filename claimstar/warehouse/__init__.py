"""Star schema modelling, storage, loading and validation."""
