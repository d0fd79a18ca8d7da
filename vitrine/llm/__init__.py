"""Operators that prepare training text: search, cleaning, de-duplication, packing, tokenising."""
