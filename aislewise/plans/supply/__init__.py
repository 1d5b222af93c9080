"""Curate the order and inventory feeds, and report on delivery, demand and stock."""
