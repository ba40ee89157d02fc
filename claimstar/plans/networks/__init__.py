"""Network analysis of hospitals and diagnoses."""
