"""plans of spokewise."""
