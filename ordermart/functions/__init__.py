"""Column-level functions: text cleaning, time parsing, money and ratios."""
