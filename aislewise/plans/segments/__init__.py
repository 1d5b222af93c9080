"""Segment shoppers by purchase, browsing and cart completion frequency."""
