"""Column expressions for cleaning and parsing text, numbers, pay, dates and URLs."""
