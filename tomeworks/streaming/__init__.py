"""Structured Streaming maintenance of the corpus and its derived tables."""
from tomeworks.streaming.corpus_stream import (
    CorpusStream,
    daily_word_counts_stream,
    new_terms_stream,
)

__all__ = ["CorpusStream", "daily_word_counts_stream", "new_terms_stream"]
