"""ledgerspark: set-based accounting and payroll operators for many companies' books.

Each operator is a function from DataFrames to DataFrames. ``book_id`` leads
every join, group and window key, so one plan serves thousands of books.
"""

__version__ = "0.1.0"
