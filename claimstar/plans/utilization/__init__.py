"""Inpatient utilization: stays, readmissions, episodes of care and bed occupancy."""
