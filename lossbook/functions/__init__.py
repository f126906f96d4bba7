"""Column builders: exact rounding, rates, RAG statuses, and SQL text for checks."""
