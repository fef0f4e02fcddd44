"""Reusable plan shapes and the end-to-end jobs built from the operators."""
