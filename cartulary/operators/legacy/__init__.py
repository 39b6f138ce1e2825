"""Operators for reading, migrating and synchronising the event-based legacy system."""
