"""Column expressions and SQL functions for money, dates, text matching and business rules."""
