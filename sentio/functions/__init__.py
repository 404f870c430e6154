"""Column -> Column text functions, character classes and fixed rule tables."""
