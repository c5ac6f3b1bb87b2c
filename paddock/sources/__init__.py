"""Readers and writers: landed JSON, landings, history and published tables."""
