"""Standard reports built on the star schema."""
