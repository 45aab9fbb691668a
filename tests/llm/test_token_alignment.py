"""Aligned tokens against a comparison of every pair, on odd texts made up for the
test."""

import random
from collections import Counter

import numpy as np
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tomeworks.llm.token_alignment import SHOWN, align_tokens, linked, weigh_links

PARTS = [" ", "  ", "\n", "\t", "a", "B", "é", "ΑΣ", "½", "'s", "’ll", "!", "中文", "😀", "한", "<|endoftext|>", "</s>", "\x00", "tion", "thand", "er", "the ", " and"]
HIDDEN = [b for b in range(256) if b not in SHOWN]
BYTE_OF = {chr(b): b for b in SHOWN} | {chr(256 + k): b for k, b in enumerate(HIDDEN)}


def tokens(tokenizers_dir, text):
    """Id and bytes of every token of either side."""
    own = Tokenizer.from_file(f"{tokenizers_dir}/byte_bpe_50k.json")
    own.encode_special_tokens = True
    other = sentencepiece.SentencePieceProcessor(model_file=f"{tokenizers_dir}/piece_bpe_32k.model")
    a = [(i, bytes(BYTE_OF[c] for c in own.id_to_token(i))) for i in own.encode(" " + text, add_special_tokens=False).ids]
    ids = other.encode(text)
    b = [(i, bytes([int(other.id_to_piece(i)[3:5], 16)]) if other.is_byte(i) else other.id_to_piece(i).replace("▁", " ").encode()) for i in ids]
    return a, b


def spans(side):
    ends = np.cumsum([len(raw) for _, raw in side]).tolist()
    return [(end - len(raw), end, i) for end, (i, raw) in zip(ends, side, strict=True)]


def plainly(tokenizers_dir, text):
    if not text:
        return [], [], [], []
    a, b = tokens(tokenizers_dir, text)
    if any(b"".join(raw for _, raw in side) != f" {text}".encode() for side in (a, b)):
        return [], [], [], []
    a, b = spans(a), spans(b)
    cuts = [0, *sorted({e for _, e, _ in a} & {e for _, e, _ in b})]
    groups = [tuple([i for s, _, i in side if low <= s < high] for side in (a, b)) for low, high in zip(cuts, cuts[1:])]
    return a, b, groups, [(i, j) for s, e, i in a for t, f, j in b if max(s, t) < min(e, f)]


def test_equals_a_comparison_of_all_pairs(make_docs, tokenizers_dir):
    random.seed(4)
    texts = ["".join(random.choices(PARTS, k=random.randint(0, 25))) for _ in range(60)]
    texts += [None, "", " ", "a▁b", "the cat", "the cat", " leading", "word " * 60]
    want = [plainly(tokenizers_dir, t) for t in texts]
    counts = Counter(pair for *_, links in want for pair in set(links))
    highest = Counter()
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    found = weigh_links(align_tokens(make_docs([(k // 2 * 2, t) for k, t in enumerate(texts)]), f"{tokenizers_dir}/byte_bpe_50k.json", f"{tokenizers_dir}/piece_bpe_32k.model"))
    rows = [
        (k // 2 * 2, len(a), len(b), len(groups), len(links), ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups), sum(counts[p] == highest[p[0]] for p in links), sum(counts[p] for p in links))
        for k, (a, b, groups, links) in enumerate(want)
    ]
    assert sorted(tuple(r) for r in found.collect()) == sorted(rows)


@settings(max_examples=300, deadline=None)
@given(st.sets(st.integers(1, 300), max_size=120), st.sets(st.integers(1, 300), max_size=120), st.sets(st.integers(1, 300)))
def test_links_of_any_two_sequences(a, b, both):
    """Long equal stretches with few other ends between them, and none at all."""
    a, b = (np.array(sorted(side | both | {301}), "<i4") for side in (a, b))
    left, right = linked(a, b)
    starts = [np.append(0, side[:-1]) for side in (a, b)]
    overlap = np.maximum(starts[0][:, None], starts[1]) < np.minimum(a[:, None], b)
    assert list(zip(left.tolist(), right.tolist(), strict=True)) == list(zip(*(x.tolist() for x in np.nonzero(overlap)), strict=True))


def test_very_long_text_and_empty_table(make_docs, tokenizers_dir):
    files = f"{tokenizers_dir}/byte_bpe_50k.json", f"{tokenizers_dir}/piece_bpe_32k.model"
    row = align_tokens(make_docs([(1, "the " * 300_000 + "end")]), *files).select("n_a", "n_b", "n_groups").first()
    assert tuple(row) == (300_001,) * 3
    assert weigh_links(align_tokens(make_docs([]), *files)).count() == 0
