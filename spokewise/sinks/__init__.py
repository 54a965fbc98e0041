"""sinks of spokewise."""
