"""The emissions jobs, composed from the generic operators."""
