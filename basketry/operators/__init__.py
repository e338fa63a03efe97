"""Basket model, gold metrics and data-quality checks as DataFrame functions."""
