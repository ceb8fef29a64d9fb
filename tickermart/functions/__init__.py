"""Column expressions for calendars, numbers and price file fields."""
