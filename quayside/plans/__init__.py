"""Warehouse models, reports and refresh runs, composed from the operators."""
