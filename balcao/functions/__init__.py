"""Column expressions: text, dates, reporting periods, keys, money and ratios."""
