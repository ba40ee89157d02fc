"""Spending analysis by market, payer, hospital, patient and month."""
