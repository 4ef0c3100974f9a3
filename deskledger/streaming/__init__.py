"""Structured Streaming jobs that keep tables up to date as taps and bookings arrive."""
