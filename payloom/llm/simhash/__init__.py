"""Near-duplicate document detection using SimHash fingerprints and a generalised pigeonhole search."""
