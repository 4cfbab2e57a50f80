"""Column-level functions: text cleaning, tokens, lengths, labels and time."""
