"""Payload formats: decode message bytes into records with an event time and a source."""
