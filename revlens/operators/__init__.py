"""DataFrame-to-DataFrame operators over reviews, sentences and vectors."""
