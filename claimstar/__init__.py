"""An inpatient claims warehouse on Spark that loads feeds into a star schema for reporting."""

__version__ = "0.1.0"
