"""Column expressions: lowercasing, the two tokenizers and the strip rules."""

from tomeworks.functions.text import (
    LINE_BREAK,
    SPACE_SEPARATORS,
    WHITESPACE_RUN,
    is_punct,
    join_lines,
    line_count,
    lowercase,
    space_token_array,
    split_on_space,
    split_on_whitespace,
    strip_leading,
    strip_one_edge,
    strip_trailing,
    strip_two_edges,
    whitespace_token_array,
)

__all__ = [
    "LINE_BREAK",
    "SPACE_SEPARATORS",
    "WHITESPACE_RUN",
    "is_punct",
    "join_lines",
    "line_count",
    "lowercase",
    "space_token_array",
    "split_on_space",
    "split_on_whitespace",
    "strip_leading",
    "strip_one_edge",
    "strip_trailing",
    "strip_two_edges",
    "whitespace_token_array",
]
