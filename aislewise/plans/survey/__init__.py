"""Shopper survey analysis: recommendations, satisfaction and cart abandonment."""
