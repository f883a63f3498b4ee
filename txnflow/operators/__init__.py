"""Table operators: DataFrame -> DataFrame transforms for batch and streams."""
