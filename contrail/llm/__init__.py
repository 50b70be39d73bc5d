"""Training-data preparation: dedup, language, secrets, mixing, token counts, packing and search."""
