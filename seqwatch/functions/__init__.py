"""Column expressions: time arithmetic, change-log decoding, rendering."""
