"""Reusable distributed operators: global order, cleaning, validation."""
