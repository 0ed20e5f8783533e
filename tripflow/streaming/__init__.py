"""Ride-message codecs, event-time windows and streaming sinks."""
