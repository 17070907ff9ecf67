"""Relational building blocks shared by the warehouse jobs."""
