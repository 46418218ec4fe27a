"""Generic DataFrame transformations that are independent of any specific table."""
