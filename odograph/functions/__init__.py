"""Column expressions. Functions with no column argument reference the event columns by name."""
