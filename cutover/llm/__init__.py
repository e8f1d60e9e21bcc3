"""Training-data operators: tokenising, filtering, de-duplicating, scoring, packing and archiving texts."""
