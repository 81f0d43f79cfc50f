"""Readers and decoders for the shop's event and item input formats."""
