"""Column expressions: geometry helpers, numeral parsing and number printing."""
