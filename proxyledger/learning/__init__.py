"""Pattern mining and machine learning on stored requests."""
