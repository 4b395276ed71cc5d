from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tessellate.operators import text as X
from tessellate.plans import essays as jobs

from helpers import assert_matches_sql

ESSAYS = "doc_id long, assignment_id long, role string, submitted_at timestamp, text string"


def essays(spark, rows):
    """rows: (doc_id, assignment_id, role, text)."""
    return spark.createDataFrame([(d, a, r, None, t) for d, a, r, t in rows], ESSAYS)


def empty_lexicon(spark):
    return spark.createDataFrame([], "form string, lemma string, synsets array<string>")


def test_tokens_and_word_stats(spark):
    df = essays(spark, [(1, 1, "source", "Héllo, WORLD... 12.5 ab_c"), (2, 1, "source", None),
                        (3, 1, "source", "  ")])
    toks = {r.doc_id: r.tokens for r in X.tokenize(df).collect()}
    assert toks == {1: ["héllo", "world", "12", "5", "ab_c"], 2: [], 3: []}
    stats = {r.doc_id: (r.n_words, r.n_distinct) for r in X.word_stats(df).collect()}
    assert stats == {1: (10, 7), 2: (0, 0), 3: (0, 0)}


def test_function_words_ignore_case(spark):
    t = spark.createDataFrame([(1, ["the", "cat", "an", "the", "dog"])], "doc_id long, tokens array<string>")
    assert X.remove_function_words(t, ["The", "AN"]).first().tokens == ["cat", "dog"]
    assert X.remove_function_words(t, []).first().tokens == ["the", "cat", "an", "the", "dog"]


def test_lemmatise_first_token_too(spark):
    lex = spark.createDataFrame([("cats", "cat", []), ("ran", "run", []), ("Dogs", "dog", []), ("x", None, [])],
                                "form string, lemma string, synsets array<string>")
    t = spark.createDataFrame([(1, ["cats", "ran", "dogs", "x", "cats"]), (2, [])], "doc_id long, tokens array<string>")
    got = {r.doc_id: r.lemmas for r in X.lemmatise(t, lex).collect()}
    assert got == {1: ["cat", "run", "dogs", "x", "cat"], 2: []}


def test_copy_verdict_example(spark):
    df = essays(spark, [(1, 7, "source", "a b c d e f"), (2, 7, "suspect", "a b c d e x"),
                        (3, 7, "suspect", "a b"), (4, 8, "source", "a b c d e f")])
    sh = X.shingles(df, empty_lexicon(spark))
    got = {r.suspect_id: r for r in X.copy_verdict(df, sh).collect()}
    assert set(got) == {2, 3}
    r = got[2]
    assert (r.score5, round(r.score4, 2), r.score3, r.verdict) == (50.0, 66.67, 75.0, "rearranged")
    assert (got[3].score3, got[3].verdict) == (None, "inconclusive")


def brute_force_containment(docs):
    out = {}
    for a, b in combinations(sorted(docs), 2):
        for n in (3, 4, 5):
            ga, gb = docs[a].get(n, set()), docs[b].get(n, set())
            if ga and gb:
                score = 100.0 * len(ga & gb) / min(len(ga), len(gb))
                if score > 70:
                    out[(a, b, n)] = (len(ga & gb), round(score, 6))
    return out


def test_containment_search_equals_brute_force(spark):
    # made-up corpus: copies, partial copies, reorderings, short and empty texts
    base = "w1 w2 w3 w4 w5 w6 w7 w8 w9 w10 w11 w12"
    texts = [base, base, base + " w13 w14", "w5 w6 w7 w8 w9 w10 w11 w12 w1 w2 w3 w4", "w1 w2 w3 w4 zz",
             "q1 q2 q3 q4 q5", "q1 q2 q3 q4 q5 q6", "", "w1 w2", "w3 w4 w5 w6 w7 w8 w9"]
    df = essays(spark, [(i, 1, "source", t) for i, t in enumerate(texts)])
    sh = X.shingles(df, empty_lexicon(spark)).persist()
    docs = {}
    for r in sh.collect():
        docs.setdefault(r.doc_id, {}).setdefault(r.n, set()).add(r.ngram)
    got = {(r.doc_a, r.doc_b, r.n): (r.shared, round(r.score, 6)) for r in X.ngram_containment(sh).collect()}
    assert got == brute_force_containment(docs)


def test_sentence_pieces(spark):
    df = essays(spark, [(1, 1, "source", "a. b. "), (2, 1, "source", None), (3, 1, "source", "..x")])
    got = [(r.doc_id, r.pos, r.sentence) for r in X.split_sentences(df).orderBy("doc_id", "pos").collect()]
    assert got == [(1, 1, "a"), (1, 2, " b"), (1, 3, " "), (3, 1, "x")]


def sentence_scores(spark, suspect, source, lexicon=None):
    df = essays(spark, [(1, 1, "suspect", suspect), (2, 1, "source", source)])
    lex = lexicon if lexicon is not None else empty_lexicon(spark)
    words, synsets = X.sentence_words(X.split_sentences(df), lex)
    pairs = spark.createDataFrame([(1, 2)], "suspect_id long, source_id long")
    scored = X.with_synonyms(X.sentence_pairs(pairs, words), X.synonym_pair_counts(pairs, words, synsets))
    return scored


def test_sentence_similarity_examples(spark):
    assert [r.score for r in X.sentence_similarity(sentence_scores(spark, "a b c x y", "a b c")).collect()] == [60.0]
    assert [r.score for r in X.sentence_similarity(sentence_scores(spark, "z z z z", "a b")).collect()] == [75.0]
    lex = spark.createDataFrame([("car", "car", ["s1"]), ("auto", "auto", ["s1"]), ("motorcar", "motorcar", ["s1"])],
                                "form string, lemma string, synsets array<string>")
    scored = sentence_scores(spark, "car", "auto motorcar", lex)
    assert [r.n_pairs for r in X.synonym_matches(scored).collect()] == [2]
    assert [r.score for r in X.sentence_similarity(scored).collect()] == [200.0]


def test_first_match_and_report(spark):
    scores = spark.createDataFrame([(1, 2, 1, 1, 50.0), (1, 2, 1, 2, 75.0), (1, 2, 1, 3, 100.0), (1, 2, 2, 1, 10.0)],
                                   "suspect_id long, source_id long, suspect_pos int, source_pos int, score double")
    first = X.first_sentence_match(scores)
    assert [(r.suspect_pos, r.source_pos, r.score) for r in first.collect()] == [(1, 2, 75.0)]
    verdicts = spark.createDataFrame([(1, 2, "inconclusive"), (3, 2, "true_copy")],
                                     "suspect_id long, source_id long, verdict string")
    sentences = spark.createDataFrame([(1, 1, "x"), (1, 2, "y"), (3, 1, "z")], "doc_id long, pos int, sentence string")
    rep = {r.suspect_id: r for r in X.plagiarism_report(verdicts, sentences, first).collect()}
    assert (rep[1].n_sentences, rep[1].n_matched, rep[1].pct_matched, rep[1].similarity) == (2, 1, 50.0, 37.5)
    assert (rep[3].n_sentences, rep[3].pct_matched) == (None, None)


def test_exact_duplicates(spark):
    df = essays(spark, [(5, 1, "source", "same"), (3, 1, "source", "same"), (4, 1, "source", "Same"),
                        (6, 1, "source", " "), (7, 1, "source", " "), (5, 1, "source", "same")])
    got = {r.doc_id: (r.first_doc_id, r.n_copies) for r in X.exact_duplicates(df).collect()}
    assert got == {3: (3, 2), 5: (3, 2)}


def test_connected_components(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (7, 5), (9, 8)], "src long, dst long")
    got = {r.doc_id: (r.cluster_id, r.cluster_size) for r in X.connected_components(edges).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 5: (5, 2), 7: (5, 2), 8: (8, 2), 9: (8, 2)}


@pytest.mark.parametrize("name", ["tokenize", "split_sentences", "essay_exact_duplicates", "word_stats",
                                  "remove_function_words", "lemmatise", "shingles", "ngram_containment",
                                  "copy_verdict", "copy_clusters", "token_set_compare", "synonym_matches",
                                  "sentence_similarity", "first_sentence_match", "plagiarism_report"])
def test_job_matches_sql(spark, sf001, name):
    assert_matches_sql(getattr(jobs, name)(spark, sf001), sf001, getattr(jobs, name.upper() + "_SQL"))


def test_near_duplicates_bounds(spark, sf001):
    sh = jobs.shingles(spark, sf001).where(F.col("n") == 5).persist()
    sets = {}
    for r in sh.collect():
        sets.setdefault(r.doc_id, set()).add(r.ngram)
    got = {(r.doc_a, r.doc_b): r.j_est for r in X.near_duplicates(sh).collect()}
    ids = sorted(sets)
    strong = {(a, b) for a, b in combinations(ids, 2)
              if len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.8}
    assert strong <= set(got)
    for (a, b), j in got.items():
        true_j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        assert true_j >= 0.6 and abs(j - true_j) <= 0.1


def test_probing_equals_all_pairs(spark):
    # made-up sentences: repeats, shared words, synonyms and unrelated ones
    suspect = ("car car car drive. auto road road. the the the the x. quick fox jumps. "
               "motorcar lane. a b c d e f g. zz. y y y y y y y y z. ")
    source = "a b c d e. auto lane road. fox jumps high. the x. motorcar drive car. q. "
    df = essays(spark, [(1, 1, "suspect", suspect), (2, 1, "source", source)])
    lex = spark.createDataFrame([("car", "car", ["s1"]), ("auto", "auto", ["s1"]), ("motorcar", "motorcar", ["s1"]),
                                 ("road", "road", ["s2"]), ("lane", "lane", ["s2"]), ("jumps", "jump", [])],
                                "form string, lemma string, synsets array<string>")
    words, synsets = X.sentence_words(X.split_sentences(df), lex)
    pairs = spark.createDataFrame([(1, 2)], "suspect_id long, source_id long")
    full = X.with_synonyms(X.sentence_pairs(pairs, words), X.synonym_pair_counts(pairs, words, synsets))
    expected = sorted(tuple(r) for r in X.first_sentence_match(X.sentence_similarity(full)).collect())
    got = sorted(tuple(r) for r in X.first_matches_by_probing(pairs, words, lex).collect())
    assert got == expected and len(got) >= 4


def test_connected_components_long_chain(spark):
    order = [17, 3, 25, 8, 30, 1, 12, 22, 5, 28, 14, 9, 19, 2, 27, 11, 6, 24, 15, 20]
    edges = spark.createDataFrame(list(zip(order, order[1:])) + [(100, 101)], "src long, dst long")
    got = {r.doc_id: (r.cluster_id, r.cluster_size) for r in X.connected_components(edges).collect()}
    assert {got[v] for v in order} == {(1, len(order))}
    assert got[100] == got[101] == (100, 2)


def test_named_stop_word_list(spark):
    t = spark.createDataFrame([(1, ["the", "cat", "is", "here"])], "doc_id long, tokens array<string>")
    assert X.remove_function_words(t, "english").first().tokens == ["cat"]


def test_sequence_similarity_matches_difflib(spark):
    import difflib

    # made-up texts; the ratio is asymmetric, suspect first
    a, b = "the quick brown fox jumps", "quick brown foxes jumped over"
    df = essays(spark, [(1, 1, "suspect", a), (2, 1, "source", b), (3, 1, "suspect", None)])
    pairs = spark.createDataFrame([(1, 2), (3, 2)], "suspect_id long, source_id long")
    got = {r.suspect_id: r.similarity for r in X.sequence_similarity(pairs, df).collect()}
    assert got[1] == pytest.approx(100 * difflib.SequenceMatcher(None, a, b).ratio())
    assert got[3] is None


def invented_sentences(spark):
    # Invented essays: two suspects against one source, with copies, synonyms and repeated words.
    texts = ["car road a b. auto lane. z z z z. fox jumps. x", "motorcar road. a b c. auto. fox car", "auto lane a. car road. b c d. fox. motorcar x. y"]
    df = essays(spark, [(1, 1, "suspect", texts[0]), (2, 1, "suspect", texts[1]), (3, 1, "source", texts[2])])
    lex = spark.createDataFrame([("car", "car", ["s1"]), ("auto", "auto", ["s1", "s2"]), ("motorcar", "motorcar", ["s1"]),
                                 ("road", "road", ["s2"]), ("lane", "lane", ["s2"])], "form string, lemma string, synsets array<string>")
    pairs = spark.createDataFrame([(1, 3), (2, 3)], "suspect_id long, source_id long")
    return (pairs, *X.sentence_words(X.split_sentences(df), lex), lex)


def test_synonym_counts_need_no_join_of_sentence_pairs(spark, monkeypatch):
    monkeypatch.setattr(X, "TASK_PAIRS", 4)
    pairs, words, synsets, lex = invented_sentences(spark)
    full = X.with_synonyms(X.sentence_pairs(pairs, words), X.synonym_pair_counts(pairs, words, synsets))
    got = X.scored_sentence_pairs(pairs, words, lex)
    assert sorted(map(tuple, X.sentence_similarity(got).collect())) == sorted(map(tuple, X.sentence_similarity(full).collect()))
    assert max(r.n_pairs for r in got.collect()) > 0


def test_tasks_get_an_even_share_of_the_pairs_of_one_source(spark, monkeypatch):
    monkeypatch.setattr(X, "TASK_PAIRS", 4)
    pairs, words, _, _ = invented_sentences(spark)
    sizes = [n for n in X.sentence_pairs(pairs, words).rdd.glom().map(len).collect() if n]
    assert sum(sizes) == 54 and len(sizes) > 3 and max(sizes) < 27


def test_first_matches_are_not_sorted(spark, monkeypatch):
    monkeypatch.setattr(X, "TASK_PAIRS", 4)
    pairs, words, synsets, lex = invented_sentences(spark)
    full = X.with_synonyms(X.sentence_pairs(pairs, words), X.synonym_pair_counts(pairs, words, synsets))
    expected = X.first_sentence_match(X.sentence_similarity(full)).collect()
    got = X.first_matches_by_probing(pairs, words, lex)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected))
    plan = got._jdf.queryExecution().executedPlan().toString().splitlines()
    by_sentence = [line for line in plan if "Aggregate(key" in line and "suspect_pos" in line]
    assert by_sentence and not any("SortAggregate" in line for line in by_sentence)


def test_report_counts_matches_of_each_pair(spark, monkeypatch):
    monkeypatch.setattr(X, "TASK_PAIRS", 4)
    pairs, words, _, lex = invented_sentences(spark)
    matches = X.first_matches_by_probing(pairs, words, lex)
    verdicts = pairs.selectExpr("suspect_id", "source_id", "'inconclusive' AS verdict")
    report = {r.suspect_id: r for r in X.plagiarism_report(verdicts, words.select("doc_id", "pos"), matches).collect()}
    for suspect, n in ((1, 5), (2, 4)):
        own = [m.score for m in matches.collect() if m.suspect_id == suspect]
        assert (report[suspect].n_sentences, report[suspect].n_matched) == (n, len(own)) and own
        assert abs(report[suspect].similarity - sum(own) / n) < 1e-9


def test_sentences_are_sent_as_bare_words(spark, monkeypatch):
    monkeypatch.setattr(X, "PROBED_PAIRS", 4)
    monkeypatch.setattr(X, "WORD_CELLS", 12)
    pairs, words, synsets, lex = invented_sentences(spark)
    full = X.with_synonyms(X.sentence_pairs(pairs, words), X.synonym_pair_counts(pairs, words, synsets))
    expected = X.first_sentence_match(X.sentence_similarity(full)).collect()
    got = X.first_matches_by_probing(pairs, words, lex)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected)) and expected
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "gives" not in plan and "takes" not in plan


def test_essay_pairs_leave_texts_where_they_are(spark):
    df = essays(spark, [(1, 7, "source", "a b"), (2, 7, "suspect", "a"), (2, 7, "suspect", "a"), (3, 7, "suspect", None)])
    pairs = X.essay_pairs(df)
    assert [(r.suspect_id, r.source_id) for r in pairs.collect()] == [(2, 1)]
    assert "first(text" not in pairs._jdf.queryExecution().optimizedPlan().toString()


def test_word_sets_are_compared_by_source(spark, monkeypatch):
    monkeypatch.setattr(X, "PROBED_PAIRS", 6)
    monkeypatch.setattr(X, "BATCH_PAIRS", 5)
    pairs, words, _, _ = invented_sentences(spark)
    expected = X.token_set_compare(X.sentence_pairs(pairs, words))
    got = X.compare_word_sets(pairs, words)
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect())) and got.count() == 54
    assert "array_except" not in got._jdf.queryExecution().optimizedPlan().toString()
