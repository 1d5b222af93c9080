"""Cart abandonment analysis based on storefront messages."""
