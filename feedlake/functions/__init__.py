"""Column expressions shared by the operators: text cleansing, numbers, dates, paths."""
