"""Image jobs for photo folders and pixel files: dataset preparation, classification and nearest neighbor search."""
