"""Jobs of the clinic scheduling domain, composed from the generic operators."""
