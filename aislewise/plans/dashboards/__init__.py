"""Refresh all shopper dashboards from one survey export."""
