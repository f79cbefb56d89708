"""Training-data operators: token counts, vector search, language and quality
models, sharding, deduplication, source mixing, packing and personal data."""
