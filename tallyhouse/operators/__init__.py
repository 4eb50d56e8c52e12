"""Reusable DataFrame transformations. All avoid concentrating a hot key in a single task."""
