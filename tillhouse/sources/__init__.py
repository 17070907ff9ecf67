"""Readers of the warehouse's sources, all with declared schemas."""
