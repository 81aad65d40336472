"""Multi-step jobs that load, repair or migrate a warehouse."""
