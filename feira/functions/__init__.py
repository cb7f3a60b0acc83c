"""Column expressions shared by the operators: money, dates, vocabularies, text."""
