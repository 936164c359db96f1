"""Chat questions and knowledge documents: trigger phrases, retrieval, feedback.

Substring search is the core of several of these operators: which trigger phrases occur in a
question, which question words occur in a document. It is done as an exact equi-join on short
grams instead of a cross join of texts and patterns: every pattern is keyed by its first (up to)
three characters, every text emits its distinct grams, and each candidate is verified by looking for
the whole pattern. One pass over a text finds its grams, however long it is. The keys are few, so
they are broadcast and other grams never leave their task. Work grows with text length times the
patterns sharing a gram, never with texts times patterns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.columns import strip

GRAM = 3
WORD_PARTS = 32

# Words that let a single keyword hit count as a retrieval answer.
PROJECT_WORDS = ["hospital", "patient", "encounter", "model", "pipeline", "predict", "train"]
PATIENT_NUMBER = r"(?i)\bpatient\s*(?:id|nbr)?\s*[:=]?\s*(\d+)\b"

# Feedback routes whose answers may be promoted into the answer pack.
CERTIFIED_ROUTES = ["semantic_metric_mcp", "dimensional_metric_mcp", "script_qa", "vector_rag_mcp", "promoted_qa_qa"]
SCRIPT_PACKS = ["gold_standard", "glossary"]
PROMOTED_PACK = "promoted"
PROMOTE_LIMIT = 50


def _any_substring(text: Column, words: list[str]) -> Column:
    out = F.lit(False)
    for w in words:
        out = out | text.contains(w)
    return out


def distinct_turns(turns: DataFrame) -> DataFrame:
    """One row per turn id (rows equal in turn_id are copies)."""
    return turns.dropDuplicates(["turn_id"])


def substring_matches(texts: DataFrame, text_id: str, text: str, patterns: DataFrame, pattern: str) -> DataFrame:
    """(text_id, pattern) for every distinct non-empty pattern that occurs in the text, compared exactly."""
    pats = (patterns.select(F.col(pattern).alias("_p")).where(F.length("_p") > 0).distinct()
            .select("_p", F.substring("_p", 1, GRAM).alias("_g")))
    body = texts.select(F.col(text_id).alias("_id"), F.col(text).alias("_t")).where(F.length("_t") > 0)
    # A look-ahead matches at every position, so these are the 1, 2 and 3 characters that follow each.
    grams = F.array_distinct(F.concat(*[F.regexp_extract_all("_t", F.lit(f"(?s)(?=(.{{{k}}}))"), 1) for k in range(1, GRAM + 1)]))
    cand = (body.select("_id", "_t", F.explode(grams).alias("_g"))
            .join(F.broadcast(pats.select("_g").distinct()), "_g", "left_semi"))
    verified = cand.join(pats, "_g").where(F.contains("_t", "_p"))
    return verified.select(F.col("_id").alias(text_id), F.col("_p").alias(pattern)).distinct()


def _best_entry(hits: DataFrame, prefix: str) -> DataFrame:
    best = hits.groupBy("turn_id").agg(F.min(F.struct(
        (-F.col("hits")).alias("neg"), F.col("entry_id").isNull().alias("null_id"), "entry_id", "answer")).alias("_b"))
    return best.select("turn_id", F.col("_b.answer").alias(f"{prefix}_answer"),
                       (-F.col("_b.neg")).cast("int").alias(f"{prefix}_hits"))


def match_patterns(turns: DataFrame, entries: DataFrame) -> DataFrame:
    """Best scripted and best promoted answer per question by number of trigger phrases contained.

    hits = patterns of an entry (repeats count) found in the lower-cased question; the best entry
    has most hits, then the smallest entry_id (nulls last), then the smallest answer.
    """
    qs = distinct_turns(turns).select("turn_id", F.lower("question").alias("q"))
    # Each entry row is its own candidate, even when two rows share an id and answer.
    row_key = F.xxhash64("entry_id", "pack", "answer", "patterns").alias("_entry")
    pats = (entries.select(row_key, "entry_id", "pack", "answer", F.explode("patterns").alias("pattern"))
            .select("_entry", "entry_id", "pack", "answer", F.lower("pattern").alias("pattern")))
    found = substring_matches(qs, "turn_id", "q", pats, "pattern")
    per_entry = (found.join(pats, "pattern")
                 .groupBy("turn_id", "_entry", "pack", "entry_id", "answer").agg(F.count("*").alias("hits")))
    script = _best_entry(per_entry.where(F.col("pack").isin(SCRIPT_PACKS)), "script")
    promoted = _best_entry(per_entry.where(F.col("pack") == PROMOTED_PACK), "promoted")
    return (qs.select("turn_id").join(script, "turn_id", "left").join(promoted, "turn_id", "left")
            .select("turn_id", "script_answer", F.coalesce("script_hits", F.lit(0)).alias("script_hits"),
                    "promoted_answer", F.coalesce("promoted_hits", F.lit(0)).alias("promoted_hits")))


def upsert_documents(docs: DataFrame) -> DataFrame:
    """One current version per doc_id: latest updated_at, ties to the greater body; text is the stripped body."""
    best = (docs.where(F.col("doc_id").isNotNull()).groupBy("doc_id")
            .agg(F.max(F.struct("updated_at", "body", "title", "source")).alias("_d")))
    return best.select("doc_id", F.col("_d.title").alias("title"), strip(F.col("_d.body")).alias("text"),
                       F.col("_d.source").alias("source"), F.col("_d.updated_at").alias("updated_at"))


def newest_documents(docs: DataFrame) -> DataFrame:
    """One row per doc_id of already merged documents: the latest, ties to the greater text."""
    newest = docs.groupBy("doc_id").agg(F.max(F.struct("updated_at", "text", "title", "source")).alias("_d"))
    return newest.select(*[F.col(c if c == "doc_id" else f"_d.{c}").alias(c) for c in docs.columns])


def with_promoted(feedback: DataFrame, entries: DataFrame, known: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Feedback and answer entries as they stand after the promotions in ``known``."""
    turns = known.select(F.col("source_turn_id").alias("turn_id"), F.lit(True).alias("_known")).distinct()
    marked = feedback.join(turns, "turn_id", "left").withColumn("promoted", F.col("promoted") | F.coalesce("_known", F.lit(False)))
    return marked.select(*feedback.columns), entries.select("entry_id", "pack").unionByName(known.select("entry_id", F.lit(PROMOTED_PACK).alias("pack")))


def question_words(turns: DataFrame) -> DataFrame:
    """(turn_id, word) for every white-space separated word of the lower-cased question, repeats kept."""
    return (distinct_turns(turns)
            .select("turn_id", F.explode(F.split(strip(F.lower("question")), r"\s+")).alias("word"))
            .where(F.length("word") > 0))


def keyword_retrieval(turns: DataFrame, docs: DataFrame) -> DataFrame:
    """Best document per question by number of question words found in it (repeats count).

    A question gets the document when it has a hit and either two or more hits or a project word;
    questions naming a patient number are not searched. Question words hold no white space, so they are
    looked for in the documents' distinct words, not in every document.
    """
    qs = distinct_turns(turns).select("turn_id", F.lower("question").alias("q"))
    words = question_words(turns)
    tokens = docs.select("doc_id", F.explode(F.array_distinct(F.split(F.lower("text"), r"\s+"))).alias("token"))
    inside = substring_matches(tokens.select("token").distinct(), "token", "token", words, "word")
    found = tokens.join(inside, "token").select("doc_id", "word").distinct()
    # Many questions share a few words, so each word's questions are dealt out over several tasks.
    dealt = words.withColumn("_part", F.pmod(F.xxhash64("turn_id"), F.lit(WORD_PARTS)))
    spread = found.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(WORD_PARTS - 1).cast("bigint"))))
    hits = dealt.join(spread, ["word", "_part"]).groupBy("turn_id", "doc_id").agg(F.count("*").alias("hits"))
    best = (hits.groupBy("turn_id").agg(F.min(F.struct((-F.col("hits")).alias("neg"), "doc_id")).alias("_b"))
            .select("turn_id", F.col("_b.doc_id").alias("best_doc"), (-F.col("_b.neg")).alias("best_hits")))
    n = F.coalesce(F.col("best_hits"), F.lit(0))
    ok = (n > 0) & ((n >= 2) | _any_substring(F.col("q"), PROJECT_WORDS)) & ~F.col("q").rlike(PATIENT_NUMBER)
    return (qs.join(best, "turn_id", "left")
            .select("turn_id", F.when(ok, F.col("best_doc")).alias("doc_id"), n.cast("int").alias("hits")))


def tfidf(texts: DataFrame, text_id: str, text: str, idf: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """L2-normalised tf-idf weights (id, term, w) of lower-cased alphanumeric terms, and the idf table.

    With ``idf`` given (the documents' table), terms unknown to it get no weight, so question
    vectors live in the document space.
    """
    terms = (texts.select(F.col(text_id).alias("_id"), F.explode(F.regexp_extract_all(
        F.lower(text), F.lit(r"([a-z0-9]+)"), 1)).alias("term")))
    tf = terms.groupBy("_id", "term").agg(F.count("*").alias("tf"))
    if idf is None:
        n_docs = texts.agg(F.count("*").alias("_n"))
        idf = (tf.groupBy("term").agg(F.count("*").alias("_df")).crossJoin(F.broadcast(n_docs))
               .select("term", (F.log((F.col("_n") + 1) / (F.col("_df") + 1)) + 1.0).alias("idf")))
    raw = tf.join(idf, "term").select("_id", "term", (F.col("tf") * F.col("idf")).alias("_w"))
    norm = raw.groupBy("_id").agg(F.sqrt(F.sum(F.col("_w") * F.col("_w"))).alias("_norm"))
    weights = raw.join(norm, "_id").select(F.col("_id").alias(text_id), "term",
                                           (F.col("_w") / F.col("_norm")).alias("w"))
    return weights, idf


def vector_retrieval(turns: DataFrame, docs: DataFrame, k: int = 3) -> DataFrame:
    """The k documents nearest each question by tf-idf cosine, else the keyword answer.

    Similarity is a sparse dot product joined on shared terms (an inverted index), so only
    question-document pairs that share a term are ever formed. Questions naming a patient number
    are not searched.
    """
    doc_w, idf = tfidf(docs, "doc_id", "text")
    qs = distinct_turns(turns).select("turn_id", "question")
    q_w, _ = tfidf(qs, "turn_id", "question", idf)
    sims = (q_w.join(doc_w.withColumnRenamed("w", "dw"), "term")
            .groupBy("turn_id", "doc_id").agg(F.sum(F.col("w") * F.col("dw")).alias("similarity")))
    rank = Window.partitionBy("turn_id").orderBy(F.desc("similarity"), "doc_id")
    top = (sims.where(F.col("similarity") > 0).select("*", F.row_number().over(rank).alias("_r"))
           .where(F.col("_r") <= k)
           .groupBy("turn_id").agg(F.array_sort(F.collect_list(F.struct("_r", "doc_id", "similarity"))).alias("_top")))
    kw = keyword_retrieval(turns, docs).select("turn_id", F.col("doc_id").alias("_kw"))
    q = distinct_turns(turns).select("turn_id", F.col("question").rlike(PATIENT_NUMBER).alias("_skip"))
    vec_ids = F.transform("_top", lambda s: s["doc_id"])
    out = q.join(top, "turn_id", "left").join(kw, "turn_id", "left")
    return out.select(
        "turn_id",
        F.when(F.col("_skip"), F.lit(None))
         .when(F.col("_top").isNotNull(), vec_ids)
         .when(F.col("_kw").isNotNull(), F.array("_kw")).alias("doc_ids"),
        F.when(F.col("_skip"), F.lit(None))
         .when(F.col("_top").isNotNull(), F.transform("_top", lambda s: s["similarity"])).alias("similarities"),
        F.when(F.col("_skip"), F.lit(None)).when(F.col("_top").isNotNull(), "vector")
         .when(F.col("_kw").isNotNull(), "keyword").alias("source"))


def feedback_stats(feedback: DataFrame) -> DataFrame:
    """Positive and negative ratings, and positive unpromoted ratings on certified routes."""
    return feedback.agg(
        F.count_if(F.col("rating") == 1).alias("positive"),
        F.count_if(F.col("rating") == 0).alias("negative"),
        F.count_if((F.col("rating") == 1) & ~F.col("promoted") & F.col("route").isin(CERTIFIED_ROUTES))
        .alias("pending_promotion"))


def question_patterns(question: Column) -> Column:
    """Trigger phrases of a question: its first six and first three words (of 3+ characters) and
    its first 80 characters, lower-cased; empties and repeats dropped, order kept."""
    words = F.filter(F.regexp_extract_all(F.lower(question), F.lit(r"([a-z0-9]+)"), 1), lambda w: F.length(w) > 2)
    six = F.when(F.size(words) >= 1, F.array_join(F.slice(words, 1, 6), " "))
    three = F.when(F.size(words) >= 2, F.array_join(F.slice(words, 1, 3), " "))
    head = F.substring(strip(F.lower(question)), 1, 80)
    return F.array_distinct(F.filter(F.array(six, three, head), lambda p: p.isNotNull() & (F.length(p) > 0)))


def promote_feedback(feedback: DataFrame, entries: DataFrame, limit: int = PROMOTE_LIMIT) -> DataFrame:
    """The first ``limit`` eligible ratings in log order as new promoted answer entries.

    Eligible: rating 1, not yet promoted, certified route, non-blank question and answer. The
    first rows are a global top-k (each partition keeps its own first ``limit``), and entry
    numbers continue after the promoted entries already in the pack.
    """
    eligible = feedback.where((F.col("rating") == 1) & ~F.col("promoted") & F.col("route").isin(CERTIFIED_ROUTES)
                              & (F.length(strip("question")) > 0) & (F.length(strip("answer")) > 0))
    first = eligible.orderBy("ts", "turn_id").limit(limit)
    existing = entries.where(F.col("pack") == PROMOTED_PACK).agg(F.count("*").alias("_e"))
    order = Window.orderBy("ts", "turn_id")  # at most ``limit`` rows reach this window
    numbered = first.crossJoin(F.broadcast(existing)).select("*", F.row_number().over(order).alias("_k"))
    return numbered.select(
        F.format_string("learn_%04d", F.col("_e") + F.col("_k")).alias("entry_id"),
        question_patterns(F.col("question")).alias("patterns"), strip("answer").alias("answer"),
        F.col("turn_id").alias("source_turn_id"), "route", F.lit(1).alias("confidence"))


_STRIP = r"'^\s+|\s+$', '', 'g'"
_TURNS = "(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY turn_id) AS rn FROM chat_turns) WHERE rn = 1)"
_CURRENT_DOCS = f"""(SELECT doc_id, title, regexp_replace(body, {_STRIP}) AS text, source, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY updated_at DESC NULLS LAST, body DESC NULLS LAST,
                               title DESC NULLS LAST, source DESC NULLS LAST) AS rn
  FROM knowledge_docs WHERE doc_id IS NOT NULL) WHERE rn = 1)"""

UPSERT_DOCUMENTS_SQL = f"SELECT * FROM {_CURRENT_DOCS}"

FEEDBACK_STATS_SQL = f"""
SELECT COUNT(*) FILTER (WHERE rating = 1) AS positive, COUNT(*) FILTER (WHERE rating = 0) AS negative,
       COUNT(*) FILTER (WHERE rating = 1 AND NOT promoted AND route IN ({", ".join(repr(r) for r in CERTIFIED_ROUTES)}))
         AS pending_promotion
FROM chat_feedback"""

MATCH_PATTERNS_SQL = f"""
WITH t AS (SELECT turn_id, lower(question) AS q FROM {_TURNS}),
e AS (SELECT row_number() OVER () AS k, * FROM answer_entries),
p AS (SELECT k, entry_id, pack, answer, lower(unnest(patterns)) AS pattern FROM e),
h AS (SELECT t.turn_id, p.k, p.pack, p.entry_id, p.answer, COUNT(*) AS hits
      FROM t JOIN p ON length(p.pattern) > 0 AND contains(t.q, p.pattern) GROUP BY ALL),
s AS (SELECT turn_id, arg_min(answer, (-hits, entry_id IS NULL, entry_id, answer)) AS a, max(hits) AS n
      FROM h WHERE pack IN ('gold_standard', 'glossary') GROUP BY turn_id),
pr AS (SELECT turn_id, arg_min(answer, (-hits, entry_id IS NULL, entry_id, answer)) AS a, max(hits) AS n
       FROM h WHERE pack = 'promoted' GROUP BY turn_id)
SELECT t.turn_id, s.a AS script_answer, COALESCE(s.n, 0)::INT AS script_hits,
       pr.a AS promoted_answer, COALESCE(pr.n, 0)::INT AS promoted_hits
FROM t LEFT JOIN s USING (turn_id) LEFT JOIN pr USING (turn_id)"""

KEYWORD_RETRIEVAL_SQL = f"""
WITH t AS (SELECT turn_id, question, lower(question) AS q FROM {_TURNS}),
w AS (SELECT turn_id, unnest(string_split_regex(regexp_replace(q, {_STRIP}), '\\s+')) AS word FROM t),
d AS (SELECT doc_id, lower(text) AS body FROM {_CURRENT_DOCS}),
h AS (SELECT w.turn_id, d.doc_id, COUNT(*) AS hits FROM w JOIN d ON length(w.word) > 0 AND contains(d.body, w.word)
      GROUP BY ALL),
b AS (SELECT turn_id, arg_min(doc_id, (-hits, doc_id)) AS doc_id, max(hits) AS hits FROM h GROUP BY turn_id)
SELECT t.turn_id,
       CASE WHEN COALESCE(b.hits, 0) > 0
             AND (b.hits >= 2 OR {" OR ".join(f"contains(t.q, '{w}')" for w in PROJECT_WORDS)})
             AND NOT regexp_matches(t.question, '{PATIENT_NUMBER}') THEN b.doc_id END AS doc_id,
       COALESCE(b.hits, 0)::INT AS hits
FROM t LEFT JOIN b USING (turn_id)"""

PROMOTE_FEEDBACK_SQL = f"""
WITH el AS (SELECT * FROM chat_feedback
            WHERE rating = 1 AND NOT promoted AND route IN ({", ".join(repr(r) for r in CERTIFIED_ROUTES)})
              AND length(regexp_replace(question, {_STRIP})) > 0 AND length(regexp_replace(answer, {_STRIP})) > 0
            ORDER BY ts, turn_id LIMIT {PROMOTE_LIMIT}),
n AS (SELECT *, row_number() OVER (ORDER BY ts, turn_id) AS k,
             list_filter(regexp_extract_all(lower(question), '[a-z0-9]+'), lambda x: length(x) > 2) AS words FROM el),
c AS (SELECT *, list_filter([
         CASE WHEN len(words) >= 1 THEN array_to_string(words[1:6], ' ') END,
         CASE WHEN len(words) >= 2 THEN array_to_string(words[1:3], ' ') END,
         substr(lower(regexp_replace(question, {_STRIP})), 1, 80)], lambda x: x IS NOT NULL AND length(x) > 0) AS cands
      FROM n),
e AS (SELECT COUNT(*) AS c FROM answer_entries WHERE pack = 'promoted')
SELECT printf('learn_%04d', e.c + k) AS entry_id,
       list_filter(cands, lambda x, i: list_position(cands, x) = i) AS patterns,
       regexp_replace(answer, {_STRIP}) AS answer, turn_id AS source_turn_id, route, 1 AS confidence
FROM c, e"""
