"""Load plans: what to request, what to overwrite, and when to advance a cursor."""
