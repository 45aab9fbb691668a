"""Both tokenizing operators against the tokenizers library, on odd strings made
up for the test."""

import random
import zlib
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from tomeworks.llm.lexicon import Lexicon, compile_lexicon, encode_words
from tomeworks.llm.token_files import documents, read_tokens, write_tokens

PARTS = [" ", "  ", "\n", "\t", "a", "B", "é", "é", "ΑΣ", "İ", "Ա", "12", "½", "'s", "'", "’ll", "!", "中文", "한", "😀", "<|endoftext|>", "\x01", "\x1c", "\x85", "\r\n", "_", "the", "\x00", "ﬁ", "٣"]


@pytest.fixture(scope="module")
def rows():
    random.seed(5)
    texts = ["".join(random.choices(PARTS, k=random.randint(0, 25))) for _ in range(600)]
    return [*enumerate(texts), (900, None), (901, ""), (902, "word " * 30_000)]


def test_token_files(spark, make_docs, rows, tokenizers_dir, scratch):
    library = Tokenizer.from_file(f"{tokenizers_dir}/byte_bpe_50k.json")
    write_tokens(make_docs([*rows, (None, "x")]), f"{scratch}/tokens", f"{tokenizers_dir}/byte_bpe_50k.json")
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in read_tokens(spark, f"{scratch}/tokens").collect()}
    start, want = 0, {}
    for doc, text in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want[doc] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert got == want
    for shard in spark.read.parquet(f"{scratch}/tokens/manifest").collect():
        for index, ids in documents(f"file:{scratch}/tokens", shard.asDict(), [3, 902]):
            assert [len(x) for x in ids] == [want[d][1] for d in index["doc_id"]]


def test_word_tokens(make_docs, rows, tokenizers_dir):
    library = Tokenizer.from_file(f"{tokenizers_dir}/word_bpe_49k.json")
    library.no_truncation()
    got = {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in encode_words(make_docs(rows), f"{tokenizers_dir}/word_bpe_49k.json").collect()}
    for doc, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        digests = [sha256(x.encode()).hexdigest() for x in (" ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False))]
        assert got[doc] == (len(ids), *digests), repr(text)


def test_lexicon_finds_its_words_only(scratch):
    words = {"nation": [1, 2], "station": [3], "stationed": [4, 5], "at": [6], "été": [7]}
    with open(f"{scratch}/lexicon", "wb") as out:
        out.write(compile_lexicon(words))
    found = Lexicon(f"{scratch}/lexicon").find([*words, "stat", "nationed", "", "x" * 99])
    assert [f if f is None else f.tolist() for f in found] == [*words.values(), None, None, None, None]


def test_empty_tables(spark, make_docs, tokenizers_dir, scratch):
    write_tokens(make_docs([]), f"{scratch}/none", f"{tokenizers_dir}/byte_bpe_50k.json")
    assert read_tokens(spark, f"{scratch}/none").count() == 0
    assert encode_words(make_docs([]), f"{tokenizers_dir}/word_bpe_49k.json").count() == 0
