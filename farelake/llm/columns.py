"""Temporary column names that avoid collisions with input columns."""

import uuid


def private_name() -> str:
    """Generate a unique name for a temporary column."""
    return f"working_{uuid.uuid4().hex}"
