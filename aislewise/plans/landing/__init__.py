"""Validate the CSV files that land in the raw zone and promote them to the processed zone."""
