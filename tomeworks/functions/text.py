"""Text expressions shared by every job.

Everything here returns a ``Column`` built from Spark's native string
functions, so tokenizing and stripping run inside whole-stage code
generation on the executors; no Python code touches a row.

Two tokenizers exist because the word-count jobs and the keyword job cut
text differently:

* the word-count tokenizer joins lines with a space and splits on U+0020,
  so only the space and the line breaks separate tokens (tabs, no-break
  spaces and ideographic spaces stay inside tokens);
* the keyword tokenizer splits on runs of any Unicode white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line breaks recognised when text is split into lines: CR LF as one break,
# then LF, CR, VT (U+000B), FF (U+000C), FS/GS/RS (U+001C-U+001E), NEL (U+0085),
# LINE SEPARATOR (U+2028) and PARAGRAPH SEPARATOR (U+2029). Java regex syntax.
LINE_BREAK = "\\r\\n|[\\n\\r\\x0B\\f\\x1C-\\x1E\\x{85}\\x{2028}\\x{2029}]"

# Separators of the word-count tokenizer: the space plus the line breaks above.
# Runs are matched at once; the empty pieces this would otherwise leave are
# dropped by every job anyway.
SPACE_SEPARATORS = "[ \\n\\r\\x0B\\f\\x1C-\\x1E\\x{85}\\x{2028}\\x{2029}]+"

# White space of the keyword tokenizer: U+0009-U+000D, U+001C-U+0020, U+0085,
# U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
# U+200B, U+00AD and U+FEFF are not white space.
WHITESPACE_CLASS = (
    "\\t-\\r\\x1C-\\x20\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"
)
# The same class for the split of whole texts, several times as fast: Java looks up
# single characters below U+0100 in a table and skips the rest for most others.
WHITESPACE_RUN = (
    "[\\t\\n\\x0B\\f\\r\\x1C\\x1D\\x1E\\x1F\\x20\\x{85}\\x{A0}"
    "[\\x{1680}-\\x{3000}&&[\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]]]+"
)
NON_WHITESPACE = "[^" + WHITESPACE_CLASS + "]"
NON_SPACE_SEPARATOR = "[^ \\n\\r\\x0B\\f\\x1C-\\x1E\\x{85}\\x{2028}\\x{2029}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lowercase(text: Column | str) -> Column:
    """Full, locale-independent Unicode lowercasing (dotted capital I becomes
    ``i`` + U+0307, a word-final capital sigma becomes final sigma)."""
    return F.lower(_col(text))


def join_lines(text: Column | str) -> Column:
    """Join the lines of ``text`` with one space, as ``' '.join(s.splitlines())``:
    one final line break is dropped, every other break becomes a space."""
    t = _col(text)
    without_last = F.regexp_replace(t, "(?:" + LINE_BREAK + ")\\z", "")
    return F.regexp_replace(without_last, LINE_BREAK, " ")


def split_on_space(text: Column | str) -> Column:
    """Split on U+0020 only; tabs and other white space stay inside tokens."""
    return F.split(_col(text), " ")


def split_on_whitespace(text: Column | str) -> Column:
    """Split on runs of Unicode white space, without empty tokens."""
    return F.array_remove(F.split(_col(text), WHITESPACE_RUN), "")


def space_token_array(text: Column | str) -> Column:
    """Lowercase tokens of the word-count jobs, as an array in text order.

    Lowercasing, joining lines and splitting on the space are fused into one
    split on the space and the line breaks; only the number of empty pieces
    differs, and those are removed."""
    return F.array_remove(F.split(lowercase(text), SPACE_SEPARATORS), "")


def whitespace_token_array(text: Column | str) -> Column:
    """Lowercase tokens of the keyword job, as an array in text order."""
    return split_on_whitespace(lowercase(text))


def has_space_token(text: Column | str) -> Column:
    """True when the text holds at least one word-count token."""
    return F.coalesce(F.regexp_like(_col(text), F.lit(NON_SPACE_SEPARATOR)), F.lit(False))


def has_whitespace_token(text: Column | str) -> Column:
    """True when the text holds at least one keyword-job token."""
    return F.coalesce(F.regexp_like(_col(text), F.lit(NON_WHITESPACE)), F.lit(False))


def line_count(text: Column | str) -> Column:
    """One plus the number of line breaks, CR LF counting once."""
    return F.regexp_count(_col(text), F.lit(LINE_BREAK)) + F.lit(1)


def is_punct(ch: Column, punct: Column) -> Column:
    """True when the one-character string ``ch`` occurs in ``punct``.

    ``punct`` is the raw text of a punctuation file: every character of it
    counts, brackets, quotes, commas, the space and the newline included."""
    return (F.length(ch) == 1) & (F.instr(punct, ch) > 0)


def _last(t: Column) -> Column:
    return t.substr(F.length(t), F.lit(1))


def _first(t: Column) -> Column:
    return t.substr(F.lit(1), F.lit(1))


def _drop_last(t: Column) -> Column:
    return t.substr(F.lit(1), F.length(t) - 1)


def _drop_first(t: Column) -> Column:
    return t.substr(F.lit(2), F.length(t))


def strip_trailing(term: Column | str, punct: Column) -> Column:
    """Remove at most one final character when it is punctuation."""
    t = _col(term)
    return F.when(is_punct(_last(t), punct), _drop_last(t)).otherwise(t)


def strip_leading(term: Column | str, punct: Column) -> Column:
    """Remove at most one initial character when it is punctuation."""
    t = _col(term)
    return F.when(is_punct(_first(t), punct), _drop_first(t)).otherwise(t)


def strip_two_edges(term: Column | str, punct: Column) -> Column:
    """Word-count rule: strip the last character if it is punctuation, then
    the first character of that result if it is. No length guard, so a lone
    mark becomes the empty string."""
    return strip_leading(strip_trailing(term, punct), punct)


def strip_one_edge(term: Column | str, punct: Column) -> Column:
    """Keyword rule: a token of two or more characters loses its last
    character if that is punctuation, otherwise its first if that is.
    At most one character goes; one-character tokens stay as they are."""
    t = _col(term)
    long_enough = F.length(t) >= 2
    return (
        F.when(long_enough & is_punct(_last(t), punct), _drop_last(t))
        .when(long_enough & is_punct(_first(t), punct), _drop_first(t))
        .otherwise(t)
    )
