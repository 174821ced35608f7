"""Monthly pay runs, statements and corrections."""
