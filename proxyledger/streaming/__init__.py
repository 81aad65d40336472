"""Streaming tables that are updated incrementally as log files arrive in a folder."""
