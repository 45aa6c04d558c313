"""Text jobs for articles and posts: sequence encoding, embeddings, classification and text generation."""
