"""Document tokenization and packing into training sequences with a grouping genetic algorithm."""
