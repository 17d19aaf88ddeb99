"""Entity resolution for products and brands across different ids and spellings."""
