"""DataFrame operators: sequences, matrices, popularity, retrieval, features, labels, ranking."""
