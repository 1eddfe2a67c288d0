"""Column expressions: text clean-up, money, dates, keyword rules and slugs."""
