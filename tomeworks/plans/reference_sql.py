r"""DuckDB statements of what the corpus queries return.

Each constant is a self-contained query over views named like the tables
(``book_files``, ``file_removals``, ``stop_words``, ``punct_sets``,
``shelves``, ``book_catalog``, ``term_lookups``). They restate the results
independently of Spark and serve as the tests' reference.

DuckDB's ``lower`` uses the simple case mapping, so the dotted capital I and
a word-final capital sigma are mapped by hand first.
"""

# The current corpus: newest version per path, removals, hidden names and
# empty content applied.
CURRENT_CORPUS = r"""
with ranked as (
  select *, row_number() over (
    partition by file_path
    order by modified_at desc, landed_at desc, content desc nulls last,
             book_id desc nulls last, shelf_id desc nulls last) as rn
  from book_files
  where not regexp_matches(regexp_extract(file_path, '[^/]*$'), '^[_.]')
),
rem as (select file_path, max(removed_at) as last_removed from file_removals group by 1)
select r.file_path as doc_id, r.book_id, r.shelf_id, r.content as text, r.modified_at, r.landed_at
from ranked r left join rem using (file_path)
where r.rn = 1 and (rem.last_removed is null or rem.last_removed < r.landed_at)
  and r.content is not null and r.content <> ''
"""

_LOWER = r"lower(regexp_replace(replace(text, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))"
_LINE_BREAK = r"'\r\n|[\n\r\x0B\f\x1C-\x1E\x{85}\x{2028}\x{2029}]'"
_SPACE_SEP = r"'[ \n\r\x0B\f\x1C-\x1E\x{85}\x{2028}\x{2029}]+'"
_WS = r"'[\t-\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'"


def _corpus_cte() -> str:
    return f"corpus as ({CURRENT_CORPUS})"


_SPACE_TOKENS_CTE = (
    "space_toks as (select doc_id, unnest(regexp_split_to_array("
    + _LOWER
    + ", "
    + _SPACE_SEP
    + ")) as token from corpus), stoks as (select doc_id, token from space_toks where token <> '')"
)

_WS_TOKENS_CTE = (
    "ws_toks as (select doc_id, unnest(regexp_split_to_array("
    + _LOWER
    + ", "
    + _WS
    + ")) as token from corpus), wtoks as (select doc_id, token from ws_toks where token <> '')"
)

_STRIP_ONE = (
    "case when length(token) >= 2 and contains(p.raw_text, right(token, 1)) then left(token, length(token) - 1) "
    "when length(token) >= 2 and contains(p.raw_text, left(token, 1)) then substr(token, 2) else token end"
)

_STRIP_TWO_OF = (
    "case when length(s1) > 0 and contains(p.raw_text, left(s1, 1)) then substr(s1, 2) else s1 end"
)
_STRIP_TRAILING = (
    "case when length(token) > 0 and contains(p.raw_text, right(token, 1)) then left(token, length(token) - 1) else token end"
)

_TF_CTE = (
    "terms as (select doc_id, " + _STRIP_ONE + " as term from wtoks, "
    "(select raw_text from punct_sets where set_name = 'classic') p), "
    "tf as (select doc_id, term, count(*) as tf from terms group by 1, 2)"
)

_WITH_TF = f"with {_corpus_cte()}, {_WS_TOKENS_CTE}, {_TF_CTE}"
_WITH_SPACE = f"with {_corpus_cte()}, {_SPACE_TOKENS_CTE}"

# Word-count vocabulary with occurrence counts.
VOCABULARY_COUNTS = f"{_WITH_SPACE} select token as term, count(*) as cnt from stoks group by 1"

# Job A: top 40 tokens seen at least three times.
TOP_WORDS = f"""{_WITH_SPACE},
counts as (select token as term, count(*) as cnt from stoks group by 1 having count(*) >= 3)
select cast(row_number() over (order by cnt desc, term) as integer) as rank, term, cnt
from counts order by cnt desc, term limit 40"""

# Job B: top 40 tokens after the en-core stop list.
TOP_CONTENT_WORDS = f"""{_WITH_SPACE},
counts as (select token as term, count(*) as cnt from stoks
           where token not in (select raw_line from stop_words where list_name = 'en-core') group by 1)
select cast(row_number() over (order by cnt desc, term) as integer) as rank, term, cnt
from counts order by cnt desc, term limit 40"""

# Job C: top 40 raw content tokens of 2+ characters, stripped after counting.
TOP_STRIPPED_WORDS = f"""{_WITH_SPACE},
counts as (select token, count(*) as cnt from stoks
           where length(token) >= 2
             and token not in (select raw_line from stop_words where list_name = 'en-core') group by 1),
best as (select cast(row_number() over (order by cnt desc, token) as integer) as rank, token, cnt
         from counts order by cnt desc, token limit 40),
s1 as (select rank, token, cnt, {_STRIP_TRAILING} as s1 from best, (select raw_text from punct_sets where set_name = 'classic') p)
select rank, token as raw_token, {_STRIP_TWO_OF} as term, cnt from s1, (select raw_text from punct_sets where set_name = 'classic') p"""

# Job C variant: strip first, then stop filter and count.
MERGED_STRIPPED_WORD_COUNTS = f"""{_WITH_SPACE},
s1 as (select {_STRIP_TRAILING} as s1 from stoks, (select raw_text from punct_sets where set_name = 'classic') p
       where length(token) >= 2),
stripped as (select {_STRIP_TWO_OF} as term from s1, (select raw_text from punct_sets where set_name = 'classic') p),
counts as (select term, count(*) as cnt from stripped
           where term <> '' and term not in (select raw_line from stop_words where list_name = 'en-core') group by 1)
select cast(row_number() over (order by cnt desc, term) as integer) as rank, term, cnt
from counts order by cnt desc, term limit 40"""

# Per-document keyword-term frequencies.
TERM_FREQUENCIES = f"{_WITH_TF} select doc_id, term, tf from tf"

# Documents containing each keyword term.
DOCUMENT_FREQUENCIES = f"{_WITH_TF} select term, count(*) as df from tf group by 1"

_N_DOCS = "(select count(distinct doc_id) from tf)"

# Corpus size used by TF-IDF.
CORPUS_SIZE = f"""{_WITH_TF}
select {_N_DOCS} as n_docs, (select max(df) from (select count(*) as df from tf group by term)) as max_df,
       (select count(*) from corpus) as n_rows"""

# Inverse document frequency of every term.
IDF_TABLE = f"""{_WITH_TF}, dfs as (select term, count(*) as df from tf group by 1)
select term, df, ln({_N_DOCS} / df) as idf from dfs"""

# Sparse TF-IDF table.
TFIDF_SCORES = f"""{_WITH_TF}, dfs as (select term, count(*) as df from tf group by 1)
select doc_id, term, tf, tf * ln({_N_DOCS} / df) as score from tf join dfs using (term)"""

# Job D: top 5 terms per document by TF-IDF rounded to 6 places.
TOP_TFIDF_KEYWORDS = f"""{_WITH_TF}, dfs as (select term, count(*) as df from tf group by 1),
scored as (select doc_id, term, tf, round(tf * ln({_N_DOCS} / df), 6) as score from tf join dfs using (term)),
ranked as (select *, row_number() over (partition by doc_id order by score desc, term) as rank from scored)
select doc_id, cast(rank as integer) as rank, term, tf, score from ranked where rank <= 5"""

# Documents of a release: damaged deliveries set aside, keywords in rank order.
CORPUS_RELEASE = f"""with sound as (
  select * from book_files where content is not null and (byte_size is null or byte_size = strlen(content))),
corpus as ({CURRENT_CORPUS.replace("from book_files", "from sound")}), {_WS_TOKENS_CTE}, {_TF_CTE},
dfs as (select term, count(*) as df from tf group by 1),
scored as (select doc_id, term, round(tf * ln({_N_DOCS} / df), 6) as score from tf join dfs using (term)),
ranked as (select *, row_number() over (partition by doc_id order by score desc, term) as rank from scored),
best as (select doc_id, list(term order by rank) as keywords from ranked where rank <= 5 group by 1)
select c.doc_id, c.modified_at, coalesce(b.keywords, []) as keywords from corpus c left join best b using (doc_id)"""

# Five most frequent terms per document.
TOP_TERMS_PER_DOCUMENT = f"""{_WITH_TF},
ranked as (select *, row_number() over (partition by doc_id order by tf desc, term) as rank from tf)
select doc_id, cast(rank as integer) as rank, term, tf from ranked where rank <= 5"""

# Terms occurring exactly once in the corpus.
RARE_TERMS = f"""{_WITH_TF}
select term, min(doc_id) as doc_id from tf group by term having sum(tf) = 1"""

# Stop lists as word sets.
LOAD_STOP_LISTS = """
select list_name, raw_line as word, min(line_no) as first_line from stop_words group by 1, 2"""

# Removal notices checked against deliveries.
REMOVAL_AUDIT = """
with n as (select file_path, removed_at, reason, count(*) as copies from file_removals group by 1, 2, 3),
l as (select file_path, min(landed_at) as lo, max(landed_at) as hi from book_files group by 1)
select n.file_path, n.removed_at, n.reason, n.copies,
       coalesce(l.lo <= n.removed_at, false) as matched, coalesce(l.hi > n.removed_at, false) as revived
from n left join l using (file_path)"""

# Catalog against current files.
CATALOG_FILE_RECONCILIATION = f"""with {_corpus_cte()},
f as (select book_id, count(*) as n_files, sum(length(text)) as n_chars from corpus where book_id is not null group by 1)
select coalesce(c.book_id, f.book_id) as book_id, c.book_id is not null as in_catalog, c.title,
       coalesce(f.n_files, 0) as n_files, cast(coalesce(f.n_chars, 0) as bigint) as n_chars
from book_catalog c full outer join f on c.book_id = f.book_id"""

# Texts stored under several paths.
EXACT_DUPLICATE_FILES = f"""with {_corpus_cte()},
g as (select text, min(doc_id) as group_id, count(*) as group_size from corpus group by text having count(*) >= 2)
select c.doc_id, g.group_id, g.group_size from corpus c join g using (text)"""

# Stop-list lines and how many tokens each matches.
STOP_LIST_AUDIT = f"""{_WITH_SPACE},
hits as (select token, count(*) as cnt from stoks group by 1)
select s.list_name, s.line_no, s.raw_line, coalesce(h.cnt, 0) as cnt
from stop_words s left join hits h on s.raw_line = h.token"""

# Per-shelf top 20 content words with the shelf's own stop list.
SHELF_TOP_CONTENT_WORDS = f"""with {_corpus_cte()},
space_toks as (select shelf_id, unnest(regexp_split_to_array({_LOWER}, {_SPACE_SEP})) as token
               from corpus where shelf_id is not null),
counts as (select t.shelf_id, t.token as term, count(*) as cnt from space_toks t
           join shelves s on s.shelf_id = t.shelf_id
           where t.token <> '' and not exists (
             select 1 from stop_words w where w.list_name = s.stop_list and w.raw_line = t.token)
           group by 1, 2),
ranked as (select *, row_number() over (partition by shelf_id order by cnt desc, term) as rank from counts)
select shelf_id, cast(rank as integer) as rank, term, cnt from ranked where rank <= 20"""

# One-row corpus overview.
CORPUS_SUMMARY = f"""{_WITH_SPACE},
per_doc as (select c.doc_id, coalesce(t.n, 0) as n from corpus c
            left join (select doc_id, count(*) as n from stoks group by 1) t using (doc_id))
select (select count(*) from corpus) as n_docs,
       (select count(*) from per_doc where n = 0) as n_no_tokens,
       (select count(*) from stoks) as n_tokens,
       (select count(distinct token) from stoks) as n_terms,
       (select cast(sum(length(text)) as bigint) from corpus) as n_chars,
       (select count(distinct book_id) from corpus) as n_books"""

# Dense 0-based numbering of documents.
DOCUMENT_NUMBERING = f"""with {_corpus_cte()}
select doc_id, row_number() over (order by doc_id) - 1 as doc_index from corpus"""

# Vocabulary ranked by frequency.
VOCABULARY_RANKING = f"""{_WITH_SPACE},
counts as (select token as term, count(*) as cnt from stoks group by 1)
select row_number() over (order by cnt desc, term) as rank, term, cnt from counts"""


def _lower_of(col: str) -> str:
    return _LOWER.replace("text", col)


# Word-count tokens with positions.
SPACE_TOKENS = f"""with {_corpus_cte()},
t as (select doc_id, list_filter(regexp_split_to_array({_LOWER}, {_SPACE_SEP}), lambda x: x <> '') as toks from corpus)
select doc_id, unnest(generate_series(0, len(toks) - 1)) as pos, unnest(toks) as token from t where len(toks) > 0"""

# Keyword-job tokens with positions.
WHITESPACE_TOKENS = f"""with {_corpus_cte()},
t as (select doc_id, list_filter(regexp_split_to_array({_LOWER}, {_WS}), lambda x: x <> '') as toks from corpus)
select doc_id, unnest(generate_series(0, len(toks) - 1)) as pos, unnest(toks) as token from t where len(toks) > 0"""

# Both strip rules for every distinct token of either tokenizer.
TOKEN_STRIP_FORMS = f"""with {_corpus_cte()}, {_SPACE_TOKENS_CTE}, {_WS_TOKENS_CTE},
toks as (select token from stoks union select token from wtoks),
s1 as (select token, {_STRIP_TRAILING} as s1 from toks, (select raw_text from punct_sets where set_name = 'classic') p)
select token, {_STRIP_TWO_OF} as strip_two, {_STRIP_ONE} as strip_one
from s1, (select raw_text from punct_sets where set_name = 'classic') p"""

# Postings per term in doc_id order.
INVERTED_INDEX = f"""{_WITH_TF}
select term, count(*) as df, list({{'doc_id': doc_id, 'tf': tf}} order by doc_id) as postings from tf group by term"""

# Terms in at least half of all documents and whether en-core lists them.
STOPWORD_CANDIDATES = f"""{_WITH_TF}, dfs as (select term, count(*) as df from tf group by 1)
select term, df, df / {_N_DOCS} as doc_share,
       term in (select raw_line from stop_words where list_name = 'en-core') as in_list
from dfs where 2 * df >= {_N_DOCS}"""

_MONTH = "cast(date_trunc('month', timezone('UTC', modified_at)) as date)"

# Token counts and shares per UTC month of modification.
TERM_MONTHLY_TREND = f"""with {_corpus_cte()},
t as (select {_MONTH} as month, unnest(regexp_split_to_array({_LOWER}, {_SPACE_SEP})) as term from corpus),
c as (select month, term, count(*) as cnt from t where term <> '' group by 1, 2)
select month, term, cnt, cnt / sum(cnt) over (partition by month) as share from c"""

# Vocabulary growth month by month.
VOCABULARY_GROWTH_BY_MONTH = f"""with {_corpus_cte()},
d as (select {_MONTH} as month, text from corpus),
t as (select month, unnest(regexp_split_to_array({_LOWER}, {_SPACE_SEP})) as term from d),
first_seen as (select term, min(month) as month from t where term <> '' group by 1),
months as (select cast(unnest(generate_series(cast(min(month) as timestamp), cast(max(month) as timestamp), interval 1 month)) as date) as month from d),
nd as (select month, count(*) as n from d group by 1),
nt as (select month, count(*) as n from first_seen group by 1)
select m.month,
       cast(sum(coalesce(nd.n, 0)) over (order by m.month) as bigint) as n_docs,
       cast(sum(coalesce(nt.n, 0)) over (order by m.month) as bigint) as n_terms,
       cast(coalesce(nt.n, 0) as bigint) as new_terms
from months m left join nd using (month) left join nt using (month)"""

# Per-document size measures.
DOCUMENT_LENGTH_PROFILE = f"""with {_corpus_cte()}, {_SPACE_TOKENS_CTE}, {_WS_TOKENS_CTE}, {_TF_CTE},
ns as (select doc_id, count(*) as n from stoks group by 1),
nw as (select doc_id, count(*) as n from wtoks group by 1),
nt as (select doc_id, count(*) as n from tf group by 1)
select c.doc_id, length(c.text) as n_chars,
       1 + len(regexp_extract_all(c.text, {_LINE_BREAK})) as n_lines,
       coalesce(ns.n, 0) as n_space_tokens, coalesce(nw.n, 0) as n_ws_tokens, coalesce(nt.n, 0) as n_terms
from corpus c left join ns using (doc_id) left join nw using (doc_id) left join nt using (doc_id)"""

_UNIT_KEYWORDS = """{with_tf_unit},
dfs as (select term, count(*) as df from utf group by 1),
n as (select count(distinct unit) as n from utf),
scored as (select unit, term, tf, round(tf * ln((select n from n) / df), 6) as score from utf join dfs using (term)),
ranked as (select *, row_number() over (partition by unit order by score desc, term) as rank from scored {positive})
select unit as {key}, cast(rank as integer) as rank, term, tf, score from ranked where rank <= {k}"""


def _unit_tf(key: str) -> str:
    return (
        f"with {_corpus_cte()}, ws_toks as (select {key} as unit, unnest(regexp_split_to_array({_LOWER}, {_WS})) as token "
        f"from corpus where {key} is not null), wtoks as (select unit, token from ws_toks where token <> ''), "
        f"terms as (select unit, {_STRIP_ONE} as term from wtoks, (select raw_text from punct_sets where set_name = 'classic') p), "
        "utf as (select unit, term, count(*) as tf from terms group by 1, 2)"
    )


# TF-IDF keywords per book.
BOOK_TFIDF_KEYWORDS = _UNIT_KEYWORDS.format(with_tf_unit=_unit_tf("book_id"), positive="", key="book_id", k=5)

# Distinctive terms per shelf (positive scores only).
SHELF_DISTINCTIVE_TERMS = _UNIT_KEYWORDS.format(
    with_tf_unit=_unit_tf("shelf_id"), positive="where score > 0", key="shelf_id", k=10
)

# Per-language top 20 content words after the language's core stop list.
LANGUAGE_TOP_CONTENT_WORDS = f"""with {_corpus_cte()},
t as (select b.lang, unnest(regexp_split_to_array({_LOWER}, {_SPACE_SEP})) as term
      from corpus c join book_catalog b on b.book_id = c.book_id where b.lang is not null),
counts as (select lang, term, count(*) as cnt from t where term <> ''
           and not exists (select 1 from stop_words w where w.list_name = t.lang || '-core' and w.raw_line = t.term)
           group by 1, 2),
ranked as (select *, row_number() over (partition by lang order by cnt desc, term) as rank from counts)
select lang, cast(rank as integer) as rank, term, cnt from ranked where rank <= 20"""

_LOOKUP_TERMS_CTE = (
    "lt_toks as (select lookup_id, unnest(regexp_split_to_array("
    + _lower_of("query_text")
    + ", "
    + _WS
    + ")) as token from term_lookups), "
    "lterms as (select distinct lookup_id, " + _STRIP_ONE + " as term from lt_toks, "
    "(select raw_text from punct_sets where set_name = 'classic') p where token <> '')"
)

# Distinct normalised terms of each search request.
LOOKUP_TERMS = f"with {_LOOKUP_TERMS_CTE} select lookup_id, term from lterms"

_SEARCH = (
    f"{_WITH_TF}, {_LOOKUP_TERMS_CTE}, "
    "scope as (select l.lookup_id, l.shelf_id, t.term from lterms t join term_lookups l using (lookup_id)), "
    "hits as (select s.lookup_id, s.term, tf.doc_id, tf.tf from scope s join tf using (term) "
    "join corpus c on c.doc_id = tf.doc_id where s.shelf_id is null or c.shelf_id = s.shelf_id)"
)

# Documents in scope holding each lookup term.
LOOKUP_POSTINGS = f"{_SEARCH} select lookup_id, term, doc_id, tf from hits"

# Boolean AND search.
ALL_TERMS_LOOKUP = f"""{_SEARCH},
need as (select lookup_id, count(*) as n from lterms group by 1)
select h.lookup_id, h.doc_id, cast(sum(h.tf) as bigint) as matched_tf from hits h join need using (lookup_id)
group by h.lookup_id, h.doc_id, need.n having count(*) = need.n"""

# Top 10 documents per lookup by summed TF-IDF.
RANKED_LOOKUP_RESULTS = f"""{_SEARCH}, dfs as (select term, count(*) as df from tf group by 1),
summed as (select lookup_id, doc_id, round(sum(tf * ln({_N_DOCS} / df)), 6) as score from hits join dfs using (term) group by 1, 2),
ranked as (select *, row_number() over (partition by lookup_id order by score desc, doc_id) as rank from summed)
select lookup_id, cast(rank as integer) as rank, doc_id, score from ranked where rank <= 10"""

# Lookups that cannot be answered.
UNANSWERED_LOOKUPS = f"""{_SEARCH}
select lookup_id, 'no_terms' as reason from term_lookups where lookup_id not in (select lookup_id from lterms)
union all
select distinct lookup_id, 'no_match' from lterms where lookup_id not in (select lookup_id from hits)"""

# Most requested terms.
POPULAR_LOOKUP_TERMS = f"""with {_LOOKUP_TERMS_CTE},
p as (select t.term, count(*) as n_lookups, count(distinct cast(timezone('UTC', l.asked_at) as date)) as n_days
      from lterms t join term_lookups l using (lookup_id) group by 1)
select term, n_lookups, n_days, row_number() over (order by n_lookups desc, term) as rank from p"""

_KEYWORDS_CTE = (
    "dfs as (select term, count(*) as df from tf group by 1), "
    f"scored as (select doc_id, term, tf, round(tf * ln({_N_DOCS} / df), 6) as score from tf join dfs using (term)), "
    "kw as (select * from (select *, row_number() over (partition by doc_id order by score desc, term) as rank from scored) where rank <= 5)"
)

# Documents choosing each keyword.
KEYWORD_POSTINGS = f"""{_WITH_TF}, {_KEYWORDS_CTE}
select term, count(distinct doc_id) as n_docs, list(distinct doc_id order by doc_id) as doc_ids from kw group by term"""

# Keyword pairs chosen together by two or more documents.
KEYWORD_COOCCURRENCE = f"""{_WITH_TF}, {_KEYWORDS_CTE}
select a.term as term_a, b.term as term_b, count(*) as n_docs
from kw a join kw b on a.doc_id = b.doc_id and a.term < b.term group by 1, 2 having count(*) >= 2"""

# Zero-filled keyword ranking.
ZERO_FILLED_TFIDF_KEYWORDS = f"""{_WITH_TF}, dfs as (select term, count(*) as df from tf group by 1),
scored as (select doc_id, term, tf, round(tf * ln({_N_DOCS} / df), 6) as score from tf join dfs using (term)),
docs as (select distinct doc_id from tf),
pad as (select d.doc_id, v.term, 0 as tf, 0.0 as score from docs d, (select term from dfs order by term limit 5) v
        where not exists (select 1 from tf where tf.doc_id = d.doc_id and tf.term = v.term)),
allrows as (select * from scored union all select * from pad),
ranked as (select *, row_number() over (partition by doc_id order by score desc, term) as rank from allrows)
select doc_id, cast(rank as integer) as rank, term, tf, score from ranked where rank <= 5"""

# The zero-filled lists flattened: first position and last score per term.
FLAT_TFIDF_KEYWORDS = f"""with z as ({ZERO_FILLED_TFIDF_KEYWORDS}),
seq as (select term, score, row_number() over (order by doc_id, rank) - 1 as pos from z)
select term, min(pos) as first_pos, arg_max(score, pos) as score from seq group by term"""

# Job C's written form.
TOP_STRIPPED_WORDS_COLLAPSED = f"""with s as ({TOP_STRIPPED_WORDS})
select term, min(rank) as pos, arg_max(cnt, rank) as cnt from s group by term"""



_HIDDEN = "regexp_matches(regexp_extract(file_path, '[^/]*$'), '^[_.]')"
_PRINT = "concat_ws(':', sha256(content), cast(length(content) as varchar))"
_VERSION_ORDER = (
    f"modified_at, landed_at, {_PRINT}, book_id nulls first, shelf_id nulls first, byte_size nulls first"
)

# Version history with validity intervals.
CORPUS_VERSION_HISTORY = f"""
with v as (select distinct file_path, book_id, shelf_id, content, byte_size, modified_at, landed_at, delivery from book_files),
o as (select *, row_number() over w as version_no, lead(landed_at) over w as nxt from v
      window w as (partition by file_path order by {_VERSION_ORDER})),
r as (select distinct file_path, removed_at from file_removals),
f as (select o.file_path, o.version_no, min(r.removed_at) as rem from o join r
      on o.file_path = r.file_path and r.removed_at >= o.landed_at group by 1, 2)
select o.file_path, cast(o.version_no as integer) as version_no, o.modified_at, o.landed_at as valid_from,
       case when f.rem is not null and (o.nxt is null or f.rem < o.nxt) then f.rem else o.nxt end as valid_to,
       coalesce(f.rem is not null and (o.nxt is null or f.rem < o.nxt), false) as removed
from o left join f using (file_path, version_no)"""

# Every distinct delivery with its faults.
VALIDATE_BOOK_FILES = f"""
with g as (select file_path, book_id, shelf_id, content, byte_size, modified_at, landed_at, delivery, count(*) as copies
           from book_files group by all),
c as (select g.*, exists (select 1 from book_files o where o.file_path = g.file_path
        and (o.modified_at > g.modified_at or (o.modified_at = g.modified_at and o.landed_at > g.landed_at))) as newer from g)
select file_path, modified_at, landed_at, copies,
  list_sort(list_filter([
    case when content is null then 'null_content' end,
    case when content = '' then 'empty_content' end,
    case when byte_size is not null and content is not null and byte_size <> strlen(content) then 'size_mismatch' end,
    case when byte_size is null then 'size_unknown' end,
    case when {_HIDDEN} then 'hidden_name' end,
    case when contains(content, '�') then 'replacement_char' end,
    case when book_id is null or book_id not in (select book_id from book_catalog) then 'unknown_book' end,
    case when copies > 1 then 'repeated' end,
    case when newer then 'superseded' end], lambda x: x is not null)) as faults,
  content is null or coalesce(byte_size is not null and byte_size <> strlen(content), false) as quarantined
from c"""

# Punctuation sets as raw characters.
LOAD_PUNCTUATION_SETS = """
select distinct set_name, unnest(string_split(raw_text, '')) as ch from punct_sets"""

# Shared vocabulary of every pair of shelves with terms.
SHELF_VOCABULARY_OVERLAP = f"""{_WITH_TF},
v as (select distinct c.shelf_id, t.term from terms t join corpus c using (doc_id) where c.shelf_id is not null),
sizes as (select shelf_id, count(*) as n from v group by 1),
sh as (select a.shelf_id as sa, b.shelf_id as sb, count(*) as shared from v a join v b
       on a.term = b.term and a.shelf_id < b.shelf_id group by 1, 2)
select s1.shelf_id as shelf_a, s2.shelf_id as shelf_b, coalesce(sh.shared, 0) as shared,
       coalesce(sh.shared, 0) / (s1.n + s2.n - coalesce(sh.shared, 0)) as jaccard
from sizes s1 join sizes s2 on s1.shelf_id < s2.shelf_id
left join sh on sh.sa = s1.shelf_id and sh.sb = s2.shelf_id"""

# Token counts per UTC day of modification over every distinct readable delivery.
STREAM_DAILY_WORD_COUNTS = f"""
with d as (select distinct file_path, book_id, shelf_id, content, byte_size, modified_at, landed_at, delivery
           from book_files where content is not null and not {_HIDDEN}),
t as (select cast(timezone('UTC', modified_at) as date) as day,
             unnest(regexp_split_to_array({_lower_of("content")}, {_SPACE_SEP})) as term from d)
select day, term, count(*) as cnt from t where term <> '' group by 1, 2"""

# First landing time and path of every keyword term.
STREAM_NEW_TERMS = f"""
with d as (select file_path, landed_at, content from book_files where content is not null and not {_HIDDEN}),
w as (select file_path, landed_at, unnest(regexp_split_to_array({_lower_of("content")}, {_WS})) as token from d),
t as (select file_path, landed_at, {_STRIP_ONE} as term from w,
      (select raw_text from punct_sets where set_name = 'classic') p where token <> ''),
m as (select term, min(landed_at) as first_landed_at from t group by 1)
select m.term, m.first_landed_at, min(t.file_path) as first_path
from m join t on t.term = m.term and t.landed_at = m.first_landed_at group by 1, 2"""

# The folder round trip returns the corpus's ids and texts.
READ_CORPUS_FOLDER = f"with {_corpus_cte()} select doc_id, text from corpus"



# Document pairs whose term sets have Jaccard >= 0.8 (integer comparison).
NEAR_DUPLICATE_DOCUMENTS = f"""{_WITH_TF},
sizes as (select doc_id, count(*) as n from tf group by 1),
inter as (select a.doc_id as doc_a, b.doc_id as doc_b, count(*) as i from tf a join tf b
          on a.term = b.term and a.doc_id < b.doc_id group by 1, 2)
select doc_a, doc_b, i / (sa.n + sb.n - i) as jaccard
from inter join sizes sa on sa.doc_id = doc_a join sizes sb on sb.doc_id = doc_b
where 5 * i >= 4 * (sa.n + sb.n - i)"""

# Clusters of documents connected through near-duplicate pairs.
DUPLICATE_CLUSTERS = f"""with recursive pairs as ({NEAR_DUPLICATE_DOCUMENTS}),
edges as (select doc_a as a, doc_b as b from pairs union select doc_b, doc_a from pairs),
reach(node, label) as (select a, a from edges union select e.b, r.label from reach r join edges e on e.a = r.node),
lab as (select node, min(label) as cluster_id from reach group by 1)
select node as doc_id, cluster_id, count(*) over (partition by cluster_id) as cluster_size from lab"""



# Every lookup answered on the corpus rebuilt from the rows known at its time.
LOOKUP_ANSWERS_AS_OF = f"""with {_LOOKUP_TERMS_CTE},
lk as (select lookup_id, asked_at, shelf_id from term_lookups),
seen as (select l.lookup_id, b.file_path, b.book_id, b.shelf_id, b.content, b.landed_at,
           row_number() over (partition by l.lookup_id, b.file_path
             order by b.modified_at desc, b.landed_at desc, concat_ws(':', sha256(b.content), cast(length(b.content) as varchar)) desc,
                      b.book_id desc nulls last, b.shelf_id desc nulls last) as rn
         from lk l join book_files b on b.landed_at <= l.asked_at
         where not regexp_matches(regexp_extract(b.file_path, '[^/]*$'), '^[_.]')),
cur as (select s.* from seen s join lk using (lookup_id)
        where s.rn = 1 and s.content is not null and s.content <> ''
          and not exists (select 1 from file_removals r where r.file_path = s.file_path
                          and r.removed_at >= s.landed_at and r.removed_at <= lk.asked_at)),
ws as (select lookup_id, file_path as doc_id, shelf_id, unnest(regexp_split_to_array({_lower_of("content")}, {_WS})) as token from cur),
terms as (select lookup_id, doc_id, shelf_id, {_STRIP_ONE} as term from ws,
          (select raw_text from punct_sets where set_name = 'classic') p where token <> ''),
tf as (select lookup_id, doc_id, shelf_id, term, count(*) as tf from terms group by 1, 2, 3, 4),
n as (select lookup_id, count(distinct doc_id) as n from tf group by 1),
dfs as (select lookup_id, term, count(*) as df from tf group by 1, 2),
hits as (select t.lookup_id, tf.doc_id, tf.tf * ln(n.n / dfs.df) as s
         from lterms t join lk using (lookup_id)
         join tf on tf.lookup_id = t.lookup_id and tf.term = t.term
         join dfs on dfs.lookup_id = t.lookup_id and dfs.term = t.term
         join n on n.lookup_id = t.lookup_id
         where lk.shelf_id is null or tf.shelf_id = lk.shelf_id),
summed as (select lookup_id, doc_id, round(sum(s), 6) as score from hits group by 1, 2),
ranked as (select *, row_number() over (partition by lookup_id order by score desc, doc_id) as rank from summed)
select lookup_id, cast(rank as integer) as rank, doc_id, score from ranked where rank <= 10"""



# Postings in blocks of at most 10000 entries per term.
POSTING_BLOCKS = f"""{_WITH_TF},
numbered as (select term, doc_id, tf, row_number() over (partition by term order by doc_id) - 1 as i from tf)
select term, i // 10000 as block_no, list({{'doc_id': doc_id, 'tf': tf}} order by doc_id) as postings
from numbered group by 1, 2"""


BY_QUERY = {
    "current_corpus": CURRENT_CORPUS,
    "vocabulary_counts": VOCABULARY_COUNTS,
    "vocabulary_ranking": VOCABULARY_RANKING,
    "top_words": TOP_WORDS,
    "top_content_words": TOP_CONTENT_WORDS,
    "top_stripped_words": TOP_STRIPPED_WORDS,
    "merged_stripped_word_counts": MERGED_STRIPPED_WORD_COUNTS,
    "term_frequencies": TERM_FREQUENCIES,
    "document_frequencies": DOCUMENT_FREQUENCIES,
    "corpus_size": CORPUS_SIZE,
    "idf_table": IDF_TABLE,
    "tfidf_scores": TFIDF_SCORES,
    "top_tfidf_keywords": TOP_TFIDF_KEYWORDS,
    "top_terms_per_document": TOP_TERMS_PER_DOCUMENT,
    "rare_terms": RARE_TERMS,
    "load_stop_lists": LOAD_STOP_LISTS,
    "removal_audit": REMOVAL_AUDIT,
    "catalog_file_reconciliation": CATALOG_FILE_RECONCILIATION,
    "stop_list_audit": STOP_LIST_AUDIT,
    "shelf_top_content_words": SHELF_TOP_CONTENT_WORDS,
    "corpus_summary": CORPUS_SUMMARY,
    "document_numbering": DOCUMENT_NUMBERING,
    "space_tokens": SPACE_TOKENS,
    "whitespace_tokens": WHITESPACE_TOKENS,
    "token_strip_forms": TOKEN_STRIP_FORMS,
    "inverted_index": INVERTED_INDEX,
    "stopword_candidates": STOPWORD_CANDIDATES,
    "term_monthly_trend": TERM_MONTHLY_TREND,
    "vocabulary_growth_by_month": VOCABULARY_GROWTH_BY_MONTH,
    "book_tfidf_keywords": BOOK_TFIDF_KEYWORDS,
    "shelf_distinctive_terms": SHELF_DISTINCTIVE_TERMS,
    "language_top_content_words": LANGUAGE_TOP_CONTENT_WORDS,
    "keyword_postings": KEYWORD_POSTINGS,
    "keyword_cooccurrence": KEYWORD_COOCCURRENCE,
    "zero_filled_tfidf_keywords": ZERO_FILLED_TFIDF_KEYWORDS,
    "flat_tfidf_keywords": FLAT_TFIDF_KEYWORDS,
    "top_stripped_words_collapsed": TOP_STRIPPED_WORDS_COLLAPSED,
    "document_length_profile": DOCUMENT_LENGTH_PROFILE,
    "corpus_version_history": CORPUS_VERSION_HISTORY,
    "validate_book_files": VALIDATE_BOOK_FILES,
    "load_punctuation_sets": LOAD_PUNCTUATION_SETS,
    "shelf_vocabulary_overlap": SHELF_VOCABULARY_OVERLAP,
    "posting_blocks": POSTING_BLOCKS,
    "corpus_release": CORPUS_RELEASE,
}

# Queries whose final result equals a batch statement above: streams once
# consumed, the incremental store after its last run, the folder round trip.
SAME_AS_BATCH = {
    "stream_current_corpus": CURRENT_CORPUS,
    "stream_word_counts": VOCABULARY_COUNTS,
    "stream_tfidf_keywords": TOP_TFIDF_KEYWORDS,
    "stream_daily_word_counts": STREAM_DAILY_WORD_COUNTS,
    "stream_new_terms": STREAM_NEW_TERMS,
    "incremental_tfidf_refresh": TFIDF_SCORES,
    "read_corpus_folder": READ_CORPUS_FOLDER,
}
