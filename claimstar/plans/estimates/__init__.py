"""Sketches and samples for approximate queries."""
