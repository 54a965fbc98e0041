"""streaming of spokewise."""
