"""Reusable DataFrame operators: survivor picks, surrogate keys, upserts."""
