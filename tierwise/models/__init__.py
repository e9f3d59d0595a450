"""Model artifacts: the vocabulary, the classifier cascade and their registry."""
