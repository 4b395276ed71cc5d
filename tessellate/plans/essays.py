"""Essay copy-check jobs over the essay table and the lexicon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessellate.operators import passages
from tessellate.operators import text as X
from tessellate.plans.common import load, output_dir, write_parquet_and_reload
from tessellate.plans.common import typed as _typed
from tessellate.session import reliable_checkpoint


def _essays(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "essays")


def _lexicon(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "lexicon")


def tokenize(spark: SparkSession, root: str) -> DataFrame:
    """Lower-cased word tokens of every essay in text order."""
    return X.tokenize(_essays(spark, root))


def word_stats(spark: SparkSession, root: str) -> DataFrame:
    """Words (punctuation marks included) and distinct words per essay."""
    return X.word_stats(_essays(spark, root))


def remove_function_words(spark: SparkSession, root: str) -> DataFrame:
    """Tokens without the default function words."""
    return X.remove_function_words(X.tokenize(_essays(spark, root)))


def lemmatise(spark: SparkSession, root: str) -> DataFrame:
    """Every essay's tokens replaced by their lexicon lemmas."""
    return X.lemmatise(X.tokenize(_essays(spark, root)), _lexicon(spark, root))


def _shingles(spark: SparkSession, root: str, sizes: list[int] | None = None) -> DataFrame:
    return X.shingles(_essays(spark, root), _lexicon(spark, root), sizes)


def shingles(spark: SparkSession, root: str) -> DataFrame:
    """Distinct word n-grams (n = 2..5) of every essay's content sequence."""
    return _shingles(spark, root)


def ngram_containment(spark: SparkSession, root: str) -> DataFrame:
    """Corpus-wide essay pairs whose 3/4/5-gram containment exceeds 70 percent."""
    return X.ngram_containment(_shingles(spark, root, [3, 4, 5]))


def _verdicts(spark: SparkSession, root: str) -> DataFrame:
    return _typed(X.copy_verdict(_essays(spark, root), _shingles(spark, root, [3, 4, 5])),
                  "assignment_id bigint, suspect_id bigint, source_id bigint, score5 double, "
                  "score4 double, score3 double, verdict string")


def copy_verdict(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Verdict per (suspect, source) pair of an assignment, written as a table."""
    return write_parquet_and_reload(spark, _verdicts(spark, root), output_dir(spark, "copy_verdict", out))


def _inconclusive(verdicts: DataFrame) -> DataFrame:
    return verdicts.where(F.col("verdict") == "inconclusive").select("suspect_id", "source_id")


def sequence_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Character matching-block similarity of inconclusive pairs, suspect first."""
    return X.sequence_similarity(_inconclusive(copy_verdict(spark, root)), _essays(spark, root))


def split_sentences(spark: SparkSession, root: str) -> DataFrame:
    """Sentence pieces of every essay, split at each full stop."""
    return X.split_sentences(_essays(spark, root))


def _pair_docs(essays: DataFrame, pairs: DataFrame) -> DataFrame:
    """The essays that occur in ``pairs`` (on either side); only their sentences are needed."""
    ids = pairs.select(F.col("suspect_id").alias("doc_id")).unionByName(
        pairs.select(F.col("source_id").alias("doc_id"))).distinct()
    return essays.join(ids, "doc_id", "left_semi")


def _scored_pairs(spark: SparkSession, root: str, verdicts: DataFrame | None = None) -> DataFrame:
    """Sentence pairs of inconclusive essay pairs with their word sets and synonym counts."""
    essays, lexicon = _essays(spark, root), _lexicon(spark, root)
    verdicts = verdicts if verdicts is not None else copy_verdict(spark, root)
    pairs = _inconclusive(verdicts)
    words, _ = X.sentence_words(X.split_sentences(_pair_docs(essays, pairs)), lexicon)
    return X.scored_sentence_pairs(pairs, reliable_checkpoint(words), lexicon)


def token_set_compare(spark: SparkSession, root: str) -> DataFrame:
    """Shared and one-sided words of every sentence pair of inconclusive essay pairs."""
    essays = _essays(spark, root)
    pairs = _inconclusive(copy_verdict(spark, root))
    words, _ = X.sentence_words(X.split_sentences(_pair_docs(essays, pairs)), _lexicon(spark, root))
    return X.compare_word_sets(pairs, words)


def synonym_matches(spark: SparkSession, root: str) -> DataFrame:
    """Synonym pairs between unmatched words of every sentence pair of inconclusive essay pairs."""
    return X.synonym_matches(_scored_pairs(spark, root))


def sentence_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Similarity of every suspect sentence to every source sentence of inconclusive pairs."""
    return X.sentence_similarity(_scored_pairs(spark, root))


def _first_matches(spark: SparkSession, root: str, verdicts: DataFrame) -> DataFrame:
    """First matching source sentence per suspect sentence, without storing every sentence pair."""
    essays, lexicon = _essays(spark, root), _lexicon(spark, root)
    pairs = _inconclusive(verdicts)
    words, _ = X.sentence_words(X.split_sentences(_pair_docs(essays, pairs)), lexicon)
    return X.first_matches_by_probing(pairs, words, lexicon)


def first_sentence_match(spark: SparkSession, root: str) -> DataFrame:
    """Per suspect sentence, the first source sentence scoring above 60."""
    return _first_matches(spark, root, copy_verdict(spark, root))


def plagiarism_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Whole copy check: verdicts, plus sentence statistics for inconclusive pairs; written."""
    base = output_dir(spark, "plagiarism_report", out)
    verdicts = copy_verdict(spark, root, f"{base}/verdicts")
    essays = _essays(spark, root)
    matches = _first_matches(spark, root, verdicts)
    report = X.plagiarism_report(verdicts, X.split_sentences(essays), matches)
    return write_parquet_and_reload(spark, report, f"{base}/report")


def near_duplicate_essays_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate essay pairs whose 5-gram sets overlap strongly (MinHash LSH)."""
    return X.near_duplicates(_shingles(spark, root, [5]))


def copy_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of essays linked by 5-gram containment above 70 percent."""
    return X.connected_components(X.copy_links(_shingles(spark, root, [5])))


def essay_corpus_scan(spark: SparkSession, folder: str) -> DataFrame:
    """One row per plain-text essay file ``<doc_id>.txt`` of ``folder``, read whole."""
    from tessellate.sources.text import text_corpus_scan

    files = text_corpus_scan(spark, folder)
    return files.select(F.regexp_extract("file_name", r"^(\d+)\.txt$", 1).try_cast("bigint").alias("doc_id"),
                        "text").where(F.col("doc_id").isNotNull())


def essay_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Essays whose whole text is identical to another essay's."""
    return X.exact_duplicates(_essays(spark, root))


TOKENS_SQL = """
SELECT doc_id, coalesce(regexp_extract_all(lower(text), '[\\p{L}\\p{N}_]+'), []) AS tokens
FROM (SELECT DISTINCT ON (doc_id) doc_id, text FROM essays)
"""

TOKENIZE_SQL = f"SELECT doc_id, tokens, CAST(len(tokens) AS INTEGER) AS n_tokens FROM ({TOKENS_SQL})"

SPLIT_SENTENCES_SQL = """
SELECT doc_id, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY i) AS INTEGER) AS pos, sentence
FROM (SELECT doc_id, generate_subscripts(p, 1) AS i, unnest(p) AS sentence
      FROM (SELECT DISTINCT ON (doc_id) doc_id, string_split(text, '.') AS p FROM essays WHERE text IS NOT NULL))
WHERE sentence <> ''
"""

ESSAY_EXACT_DUPLICATES_SQL = """
WITH d AS (SELECT DISTINCT ON (doc_id) doc_id, text FROM essays
           WHERE text IS NOT NULL AND NOT regexp_full_match(text, '\\s*')),
g AS (SELECT text, min(doc_id) AS first_doc_id, count(*) AS n_copies FROM d GROUP BY 1 HAVING count(*) >= 2)
SELECT d.doc_id, g.first_doc_id, g.n_copies FROM d JOIN g ON d.text = g.text
"""

WORD_STATS_SQL = """
SELECT doc_id, CAST(coalesce(len(w), 0) AS INTEGER) AS n_words,
       CAST(coalesce(len(list_distinct(w)), 0) AS INTEGER) AS n_distinct
FROM (SELECT doc_id, regexp_extract_all(lower(text), '[\\p{L}\\p{N}_]+|[^\\p{L}\\p{N}_\\s\\p{Z}]') AS w
      FROM (SELECT DISTINCT ON (doc_id) doc_id, text FROM essays))
"""

REMOVE_FUNCTION_WORDS_SQL = f"""
SELECT doc_id, list_filter(tokens, lambda x: NOT list_contains(
    ['the', 'a', 'an', 'and', 'of', 'to', 'in', 'is', 'it', 'that'], lower(x))) AS tokens
FROM ({TOKENS_SQL})
"""

LEMMAS_SQL = f"""
WITH d AS ({TOKENS_SQL}),
t AS (SELECT doc_id, unnest(tokens) AS tok, generate_subscripts(tokens, 1) AS i FROM d),
l AS (SELECT form, lemma FROM lexicon WHERE lemma IS NOT NULL),
g AS (SELECT t.doc_id, list(coalesce(l.lemma, t.tok) ORDER BY t.i) AS lemmas
      FROM t LEFT JOIN l ON t.tok = l.form GROUP BY t.doc_id)
SELECT d.doc_id, coalesce(g.lemmas, []::VARCHAR[]) AS lemmas FROM d LEFT JOIN g ON d.doc_id = g.doc_id
"""

LEMMATISE_SQL = LEMMAS_SQL

SHINGLES_SQL = f"""
WITH lem AS ({LEMMAS_SQL}),
u AS (SELECT doc_id, unnest(lemmas) AS w, generate_subscripts(lemmas, 1) AS i FROM lem),
first AS (SELECT doc_id, w, min(i) AS i FROM u GROUP BY 1, 2),
c AS (SELECT doc_id, list(w ORDER BY i) AS content FROM first GROUP BY 1),
sizes AS (SELECT unnest([2, 3, 4, 5]) AS n)
SELECT doc_id, CAST(n AS INTEGER) AS n, CAST(pos AS INTEGER) AS pos,
       array_to_string(content[pos:pos + n - 1], ' ') AS ngram
FROM (SELECT doc_id, n, content, unnest(generate_series(1, len(content) - n + 1)) AS pos
      FROM c, sizes WHERE len(content) >= n)
"""

NGRAM_CONTAINMENT_SQL = f"""
WITH s AS (SELECT doc_id, n, ngram FROM ({SHINGLES_SQL}) WHERE n IN (3, 4, 5)),
m AS (SELECT doc_id, n, count(*) AS m FROM s GROUP BY 1, 2),
sh AS (SELECT a.doc_id AS doc_a, b.doc_id AS doc_b, a.n, count(*) AS shared
       FROM s a JOIN s b ON a.n = b.n AND a.ngram = b.ngram AND a.doc_id < b.doc_id GROUP BY 1, 2, 3)
SELECT doc_a, doc_b, CAST(sh.n AS INTEGER) AS n, CAST(shared AS BIGINT) AS shared,
       100.0 * shared / least(ma.m, mb.m) AS score
FROM sh JOIN m ma ON ma.doc_id = doc_a AND ma.n = sh.n JOIN m mb ON mb.doc_id = doc_b AND mb.n = sh.n
WHERE 100.0 * shared / least(ma.m, mb.m) > 70
"""

COPY_VERDICT_SQL = f"""
WITH e AS (SELECT DISTINCT ON (doc_id) * FROM essays WHERE text IS NOT NULL),
p AS (SELECT s.assignment_id, s.doc_id AS suspect_id, t.doc_id AS source_id
      FROM e s JOIN e t ON s.assignment_id = t.assignment_id AND s.role = 'suspect' AND t.role = 'source'),
g AS (SELECT doc_id, n, ngram FROM ({SHINGLES_SQL}) WHERE n IN (3, 4, 5)),
m AS (SELECT doc_id, n, count(*) AS m FROM g GROUP BY 1, 2),
sc AS (
  SELECT p.*, x.n,
         (SELECT count(*) FROM g a JOIN g b ON a.ngram = b.ngram AND a.n = b.n
          WHERE a.doc_id = p.suspect_id AND b.doc_id = p.source_id AND a.n = x.n) AS shared,
         ms.m AS ms, mt.m AS mt
  FROM p CROSS JOIN (SELECT unnest([3, 4, 5]) AS n) x
  LEFT JOIN m ms ON ms.doc_id = p.suspect_id AND ms.n = x.n
  LEFT JOIN m mt ON mt.doc_id = p.source_id AND mt.n = x.n),
w AS (
  SELECT assignment_id, suspect_id, source_id,
         max(CASE WHEN n = 5 AND ms > 0 AND mt > 0 THEN 100.0 * shared / least(ms, mt) END) AS score5,
         max(CASE WHEN n = 4 AND ms > 0 AND mt > 0 THEN 100.0 * shared / least(ms, mt) END) AS score4,
         max(CASE WHEN n = 3 AND ms > 0 AND mt > 0 THEN 100.0 * shared / least(ms, mt) END) AS score3
  FROM sc GROUP BY 1, 2, 3)
SELECT *, CASE WHEN score5 > 70 THEN 'true_copy' WHEN score4 > 70 THEN 'near_copy'
               WHEN score3 > 70 THEN 'rearranged' ELSE 'inconclusive' END AS verdict
FROM w
"""

COPY_CLUSTERS_SQL = f"""
WITH RECURSIVE c AS (SELECT doc_a, doc_b FROM ({NGRAM_CONTAINMENT_SQL}) WHERE n = 5),
e AS (SELECT doc_a AS s, doc_b AS d FROM c UNION SELECT doc_b, doc_a FROM c),
r(v, l) AS (SELECT s, s FROM e UNION SELECT e.d, r.l FROM r JOIN e ON e.s = r.v),
lab AS (SELECT v, min(l) AS cluster_id FROM r GROUP BY 1)
SELECT v AS doc_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM lab
"""

_SENTENCE_WORDS_SQL = f"""
s AS ({SPLIT_SENTENCES_SQL}),
st AS (SELECT doc_id, pos, regexp_extract_all(lower(sentence), '[\\p{{L}}\\p{{N}}_]+') AS toks FROM s),
tk AS (SELECT doc_id, pos, unnest(toks) AS tok FROM st),
lw AS (SELECT DISTINCT tk.doc_id, tk.pos, coalesce(l.lemma, tk.tok) AS word
       FROM tk LEFT JOIN (SELECT form, lemma FROM lexicon WHERE lemma IS NOT NULL) l ON tk.tok = l.form),
sw AS (SELECT st.doc_id, st.pos, len(st.toks) AS L,
              coalesce((SELECT list_sort(list(lw.word)) FROM lw WHERE lw.doc_id = st.doc_id AND lw.pos = st.pos),
                       []::VARCHAR[]) AS words
       FROM st),
pairs AS (SELECT suspect_id, source_id FROM ({COPY_VERDICT_SQL}) WHERE verdict = 'inconclusive'),
sp AS (SELECT p.suspect_id, p.source_id, a.pos AS suspect_pos, b.pos AS source_pos, a.L,
              a.words AS sw, b.words AS tw
       FROM pairs p JOIN sw a ON a.doc_id = p.suspect_id JOIN sw b ON b.doc_id = p.source_id),
cmp AS (SELECT *, list_sort(list_filter(sw, lambda x: list_contains(tw, x))) AS shared,
               list_sort(list_filter(sw, lambda x: NOT list_contains(tw, x))) AS suspect_only,
               list_sort(list_filter(tw, lambda x: NOT list_contains(sw, x))) AS source_only FROM sp),
ws AS (SELECT form AS word, unnest(synsets) AS synset FROM lexicon),
so AS (SELECT suspect_id, source_id, suspect_pos, source_pos, unnest(suspect_only) AS u FROM cmp),
tv AS (SELECT suspect_id, source_id, suspect_pos, source_pos, unnest(source_only) AS v FROM cmp),
hits AS (SELECT so.suspect_id, so.source_id, so.suspect_pos, so.source_pos, count(DISTINCT (so.u, tv.v)) AS n
         FROM so JOIN ws a ON a.word = so.u JOIN ws b ON b.synset = a.synset
         JOIN tv ON tv.suspect_id = so.suspect_id AND tv.source_id = so.source_id
                AND tv.suspect_pos = so.suspect_pos AND tv.source_pos = so.source_pos AND tv.v = b.word
         GROUP BY 1, 2, 3, 4),
scored AS (SELECT cmp.*, CAST(coalesce(hits.n, 0) AS BIGINT) AS n_pairs FROM cmp LEFT JOIN hits
           USING (suspect_id, source_id, suspect_pos, source_pos)),
sim AS (SELECT suspect_id, source_id, suspect_pos, source_pos,
               (L - len(suspect_only) + n_pairs) / L * 100.0 AS score FROM scored WHERE L > 0),
fm AS (SELECT suspect_id, source_id, suspect_pos, source_pos, score FROM (
         SELECT *, row_number() OVER (PARTITION BY suspect_id, source_id, suspect_pos ORDER BY source_pos) AS rn
         FROM sim WHERE score > 60) WHERE rn = 1)
"""

TOKEN_SET_COMPARE_SQL = f"""WITH {_SENTENCE_WORDS_SQL}
SELECT suspect_id, source_id, suspect_pos, source_pos, shared, suspect_only, source_only FROM cmp
"""

SYNONYM_MATCHES_SQL = f"""WITH {_SENTENCE_WORDS_SQL}
SELECT suspect_id, source_id, suspect_pos, source_pos, n_pairs FROM scored
"""

SENTENCE_SIMILARITY_SQL = f"""WITH {_SENTENCE_WORDS_SQL}
SELECT * FROM sim
"""

FIRST_SENTENCE_MATCH_SQL = f"""WITH {_SENTENCE_WORDS_SQL}
SELECT * FROM fm
"""

PLAGIARISM_REPORT_SQL = f"""WITH {_SENTENCE_WORDS_SQL},
v AS ({COPY_VERDICT_SQL}),
ns AS (SELECT doc_id, count(*) AS n FROM s GROUP BY 1),
agg AS (SELECT suspect_id, source_id, count(*) AS nm, sum(score) AS ss FROM fm GROUP BY 1, 2)
SELECT v.suspect_id, v.source_id, v.verdict,
       CAST(CASE WHEN v.verdict = 'inconclusive' THEN coalesce(ns.n, 0) END AS INTEGER) AS n_sentences,
       CAST(CASE WHEN v.verdict = 'inconclusive' THEN coalesce(agg.nm, 0) END AS INTEGER) AS n_matched,
       CASE WHEN v.verdict = 'inconclusive' AND coalesce(ns.n, 0) > 0 THEN 100.0 * coalesce(agg.nm, 0) / ns.n END
         AS pct_matched,
       CASE WHEN v.verdict = 'inconclusive' AND coalesce(ns.n, 0) > 0 THEN coalesce(agg.ss, 0) / ns.n END
         AS similarity
FROM v LEFT JOIN ns ON ns.doc_id = v.suspect_id
LEFT JOIN agg ON agg.suspect_id = v.suspect_id AND agg.source_id = v.source_id
"""


def copied_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every passage of a suspect essay that also stands in a source of its assignment."""
    return passages.copied_passages(_essays(spark, root))


def essay_copied_share(spark: SparkSession, root: str) -> DataFrame:
    """How much of each suspect essay is put together from source essays of any assignment."""
    return passages.copied_share(_essays(spark, root))


_COPIED_WORDS_SQL = """
WITH d AS (SELECT DISTINCT ON (doc_id) doc_id, assignment_id, role,
                  regexp_extract_all(lower(coalesce(text, '')), '[\\p{{L}}\\p{{N}}_]+') AS words FROM essays),
g AS (SELECT doc_id, assignment_id, role, words[i:i + 4] AS run, i AS pos
      FROM (SELECT *, unnest(range(1, len(words) - 3)) AS i FROM d)),
m AS (SELECT a.doc_id AS suspect_id, b.doc_id AS source_id, a.pos, min(b.pos) AS source_pos
      FROM g a JOIN g b ON a.run = b.run {same} WHERE a.role = 'suspect' AND b.role = 'source' GROUP BY 1, 2, 3)
"""

COPIED_PASSAGES_SQL = _COPIED_WORDS_SQL.format(same="AND a.assignment_id = b.assignment_id") + """,
n AS (SELECT *, coalesce(pos > lag(pos) OVER w + 5, true) AS new FROM m WINDOW w AS (PARTITION BY suspect_id, source_id ORDER BY pos)),
s AS (SELECT *, sum(new::INT) OVER (PARTITION BY suspect_id, source_id ORDER BY pos) AS k FROM n),
p AS (SELECT suspect_id, source_id, min(pos) AS start_pos, max(pos) + 5 - min(pos) AS n_words, arg_min(source_pos, pos) AS source_pos
      FROM s GROUP BY suspect_id, source_id, k)
SELECT suspect_id, source_id, start_pos, n_words, array_to_string(words[start_pos:start_pos + n_words - 1], ' ') AS passage, source_pos
FROM p JOIN d ON suspect_id = doc_id
"""

ESSAY_COPIED_SHARE_SQL = _COPIED_WORDS_SQL.format(same="") + """,
w AS (SELECT DISTINCT suspect_id, source_id, unnest(range(pos, pos + 5)) AS word FROM m),
e AS (SELECT suspect_id, source_id, count(*) AS n FROM w GROUP BY 1, 2),
b AS (SELECT DISTINCT ON (suspect_id) suspect_id, source_id, n FROM e ORDER BY suspect_id, n DESC, source_id),
t AS (SELECT suspect_id, count(DISTINCT word) AS n FROM w GROUP BY 1)
SELECT doc_id AS suspect_id, len(words) AS n_words, coalesce(t.n, 0) AS n_copied,
       CASE WHEN len(words) > 0 THEN 100.0 * coalesce(t.n, 0) / len(words) END AS pct_copied,
       b.source_id AS main_source, coalesce(b.n, 0) AS main_words
FROM d LEFT JOIN t ON doc_id = t.suspect_id LEFT JOIN b ON doc_id = b.suspect_id WHERE role = 'suspect'
"""
