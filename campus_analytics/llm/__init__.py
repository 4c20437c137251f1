"""Operators that prepare training text: counting, filtering, deduplicating, mixing and packing documents."""
