"""Readers for trip files and feeds, and the store they are loaded into."""
