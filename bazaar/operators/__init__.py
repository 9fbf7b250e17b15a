"""Generic DataFrame operators: keys, quality checks, cleansing, Type 2 history, baskets."""
