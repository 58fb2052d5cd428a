"""Batch jobs over the landed tables; each takes the folder that holds them."""
