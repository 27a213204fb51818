"""Passenger survival jobs, composed from the generic operators."""
