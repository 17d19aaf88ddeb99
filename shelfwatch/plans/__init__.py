"""Fetch planning: target brands and the collection, product and review pages to request next."""
