"""Readers of the star tables and raw inputs, and the versioned lake."""
