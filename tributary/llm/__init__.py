"""Preparation of training text: scoring, de-duplication, extraction, sharding and packing."""
