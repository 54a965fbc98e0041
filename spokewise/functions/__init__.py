"""functions of spokewise."""
