"""sources of spokewise."""
