"""Generic DataFrame transformations, independent of the sales tables."""
