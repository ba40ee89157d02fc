"""Jobs that apply the claim business rules to entire feeds."""
