"""Column expressions for text parsing, addresses, months and number formatting. None use Python UDFs."""
