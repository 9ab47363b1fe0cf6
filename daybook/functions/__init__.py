"""Column expressions for time arithmetic, text parsing, formatting, tokenization and HTML."""
