"""tomeworks: corpus analytics on Spark DataFrames.

Word counts, stop-word and punctuation handling, TF-IDF keywords, inverted
indexes, search, duplicate detection and streaming maintenance of a book
corpus, all expressed as lazy DataFrame transformations made of Spark's
built-in expressions so that Catalyst plans them and the work stays
distributed as the corpus grows.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
