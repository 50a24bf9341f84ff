"""Supervised models for census data."""
