"""Parse fetched pages and responses into typed brands, cards, products, variants and review pages.

Parsers run row by row in the scan stage. A fetch delivered twice produces duplicate records;
callers deduplicate after parsing, when the rows are small. The larger column expressions are
slow to build and never change, so they are cached.
"""
