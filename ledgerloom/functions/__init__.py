"""Column expressions for parsing numbers, dates, URLs and HTML from raw text."""
