"""Operators that prepare training text: filters, de-duplication, language, tokens, packing and archives."""
