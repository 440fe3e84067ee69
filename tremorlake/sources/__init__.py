"""Data sources: the live service, its landed responses, payload files and the event feed."""
