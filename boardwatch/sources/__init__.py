"""I/O for input tables, date partitions, published datasets and relational databases."""
