"""Table-to-table operators: preparation, factor maintenance, training, ranking."""
