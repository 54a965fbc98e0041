"""operators of spokewise."""
