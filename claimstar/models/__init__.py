"""Claims models: risk, payment, length of stay, rates, peer groups, volume and anomalies."""
