"""Near-duplicate detection and nearest-neighbour search for embedding vectors."""
