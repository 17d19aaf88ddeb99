"""Column expressions for text, JSON, HTML, money, dates and URLs."""
