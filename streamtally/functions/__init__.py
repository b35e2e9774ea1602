"""Column expressions: clocks and JSON codecs."""
