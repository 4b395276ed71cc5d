"""Randomised checks of the two exact search shortcuts against brute force.

Corpora are made up for the test from a small vocabulary so that copies,
partial overlaps, repeats and synonyms are frequent.
"""

from itertools import combinations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tessellate.operators import text as X

ESSAYS = "doc_id long, assignment_id long, role string, submitted_at timestamp, text string"
VOCAB = ["w%d" % i for i in range(9)]

texts = st.lists(st.lists(st.sampled_from(VOCAB), min_size=0, max_size=14).map(" ".join),
                 min_size=2, max_size=7)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(texts, st.booleans(), st.sampled_from([70, 70.6, 60.5]))
def test_containment_equals_brute_force(spark, corpus, duplicate, threshold):
    if duplicate:
        corpus = corpus + [corpus[0]]
    df = spark.createDataFrame([(i, 1, "source", None, t) for i, t in enumerate(corpus)], ESSAYS)
    lex = spark.createDataFrame([], "form string, lemma string, synsets array<string>")
    sh = X.shingles(df, lex)
    sets = {}
    for r in sh.collect():
        sets.setdefault((r.doc_id, r.n), set()).add(r.ngram)
    expected = {}
    for a, b in combinations(range(len(corpus)), 2):
        for n in (3, 4, 5):
            ga, gb = sets.get((a, n), set()), sets.get((b, n), set())
            if ga and gb and 100.0 * len(ga & gb) / min(len(ga), len(gb)) > threshold:
                expected[(a, b, n)] = len(ga & gb)
    got = {(r.doc_a, r.doc_b, r.n): r.shared for r in X.ngram_containment(sh, threshold=threshold).collect()}
    assert got == expected


sentences = st.lists(st.lists(st.sampled_from(VOCAB), min_size=0, max_size=8).map(" ".join),
                     min_size=1, max_size=6).map(lambda xs: ". ".join(xs) + ".")


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(sentences, sentences, st.lists(st.sampled_from(["s1", "s2", "s3"]), min_size=9, max_size=9))
def test_probing_equals_all_sentence_pairs(spark, suspect, source, synsets):
    df = spark.createDataFrame([(1, 1, "suspect", None, suspect), (2, 1, "source", None, source)], ESSAYS)
    # every other word gets a synset, so some words have several synonyms and some none
    lex = spark.createDataFrame([(w, w, [synsets[i]] if i % 2 == 0 else []) for i, w in enumerate(VOCAB)],
                                "form string, lemma string, synsets array<string>")
    words, syn = X.sentence_words(X.split_sentences(df), lex)
    pairs = spark.createDataFrame([(1, 2)], "suspect_id long, source_id long")
    full = X.with_synonyms(X.sentence_pairs(pairs, words), X.synonym_pair_counts(pairs, words, syn))
    expected = sorted((r[2], r[3], round(r[4], 9)) for r in X.first_sentence_match(X.sentence_similarity(full)).collect())
    got = sorted((r[2], r[3], round(r[4], 9)) for r in X.first_matches_by_probing(pairs, words, lex).collect())
    assert got == expected
