"""Column expressions for parsing and deriving advert fields."""
