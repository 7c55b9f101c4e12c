"""Readers for the arrival paths and the stored table."""
