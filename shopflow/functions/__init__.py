"""Column -> Column helpers: text, numbers, times and Python-literal text."""
