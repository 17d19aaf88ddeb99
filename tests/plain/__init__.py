"""Row-by-row reference implementations in pure Python, used to validate the Spark jobs.

They share no code with the library. Each function takes its input tables as lists of dicts.
"""
