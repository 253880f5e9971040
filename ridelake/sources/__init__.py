"""Readers and writers: booking lines, CSV exports and the warehouse tables."""
