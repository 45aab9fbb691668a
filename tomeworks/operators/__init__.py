"""DataFrame operators: corpus merge, tokens, counts, TF-IDF and the rest."""

from tomeworks.operators import corpus, counts, jobs, tfidf, tokens

__all__ = ["corpus", "counts", "jobs", "tfidf", "tokens"]
