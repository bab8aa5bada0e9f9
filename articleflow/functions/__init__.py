"""Column expressions for text, dates, payloads, articles and vectors."""
