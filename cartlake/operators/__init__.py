"""Generic DataFrame and table operations, parameterized by keys, rules and sort orders."""
