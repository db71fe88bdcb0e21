"""Text jobs: folding, sentence pieces, tokens, caches, vocabularies, TF-IDF and
sentiment. Each takes a session and the folder holding the tables.
``*_SQL`` constants give DuckDB reference answers used in tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions import sentiment as sm
from reviewlens.functions import text as tx
from reviewlens.operators import sentiment as so
from reviewlens.operators import text as to
from reviewlens.operators import vocabulary as vo
from reviewlens.session import work_path
from reviewlens.sources import tables as tb

# Fixed class-distinctive terms for the stand-alone rewrite job.
POSITIVE_TERMS = ["great", "perfect", "love"]
NEGATIVE_TERMS = ["waste", "broken", "bad"]

_PUNCT = r"[!-/:-@\[-`{-~]"
_WS = r"[\t-\r\x1c-\x1f\x85\p{Z}]+"
_TERMS = r"regexp_extract_all(lower({c}), '[\p{{L}}\p{{N}}_]{{2,}}')"
_NGRAMS = ("list_concat(toks, list_transform(range(greatest(len(toks) - 1, 0)), "
           "lambda i: toks[i + 1] || ' ' || toks[i + 2]))")


def token_resources(spark: SparkSession, folder: str) -> to.TokenResources:
    res = tb.Resources(spark, folder)
    return to.TokenResources.from_tables(res.stop_words, res.lemma_forms)


def lexicon(spark: SparkSession, folder: str) -> sm.Lexicon:
    res = tb.Resources(spark, folder)
    return sm.Lexicon.from_tables(res.valence_terms, res.valence_modifiers)


FOLD_TEXTS_SQL = f"""
SELECT row_id, regexp_replace(lower(coalesce(reviewText, '')), '{_PUNCT}', '', 'g') AS folded_text,
  regexp_replace(lower(coalesce(summary, '')), '{_PUNCT}', '', 'g') AS folded_summary FROM reviews"""


def fold_texts(spark: SparkSession, folder: str) -> DataFrame:
    r = tb.reviews(spark, folder)
    return r.select("row_id", tx.fold_text("reviewText").alias("folded_text"),
                    tx.fold_text("summary").alias("folded_summary"))


SENTENCE_SPLIT_SQL = """
SELECT row_id, CAST(i - 1 AS INTEGER) AS pos, parts[i] AS sentence FROM (
  SELECT row_id, string_split_regex(reviewText, '[!?.] ') AS parts FROM reviews
  WHERE reviewText IS NOT NULL) t, range(1, len(parts) + 1) r(i)"""


def sentence_split(spark: SparkSession, folder: str) -> DataFrame:
    r = tb.reviews(spark, folder).where(F.col("reviewText").isNotNull())
    return r.select("row_id", F.posexplode(tx.split_sentences("reviewText")).alias("pos", "sentence")) \
        .select("row_id", F.col("pos").cast("int"), "sentence")


STAR_HINT_SUMMARIES_SQL = """
SELECT row_id, CASE
  WHEN lower(summary) LIKE '%five star%' THEN summary || ' excellent'
  WHEN lower(summary) LIKE '%four star%' THEN summary || ' okay'
  WHEN lower(summary) LIKE '%three star%' OR lower(summary) LIKE '%two star%'
    OR lower(summary) LIKE '%one star%' THEN summary || ' terrible'
  ELSE summary END AS hinted_summary FROM reviews"""


def star_hint_summaries(spark: SparkSession, folder: str) -> DataFrame:
    r = tb.reviews(spark, folder)
    return r.select("row_id", tx.star_hint("summary").alias("hinted_summary"))


def _replace_sql():
    expr = "reviewText"
    for t in POSITIVE_TERMS:
        expr = f"replace({expr}, ' {t}', ' {tx.POSITIVE_MESSAGE}')"
    for t in NEGATIVE_TERMS:
        expr = f"replace({expr}, ' {t}', ' {tx.NEGATIVE_MESSAGE}')"
    return f"SELECT row_id, {expr} AS replaced_text FROM reviews"


REPLACE_POLAR_TERMS_SQL = _replace_sql()


def replace_polar_terms(spark: SparkSession, folder: str) -> DataFrame:
    r = tb.reviews(spark, folder)
    return r.select("row_id", tx.replace_polar_terms("reviewText", POSITIVE_TERMS, NEGATIVE_TERMS)
                    .alias("replaced_text"))


def _split_tokens_sql(c: str) -> str:
    folded = f"regexp_replace(lower({c}), '{_PUNCT}', '', 'g')"
    spaced = f"regexp_replace({folded}, '([«“‘„»”’])', ' \\1 ', 'g')"
    words = f"list_filter(string_split_regex({spaced}, '{_WS}'), lambda x: x <> '')"
    cases = " ".join(f"WHEN '{w}' THEN ['{a}', '{b}']" for w, (a, b) in tx.TOKEN_SPLITS.items())
    return f"flatten(list_transform({words}, lambda x: CASE x {cases} ELSE [x] END))"


# Kept tokens of folded text and summary: (row_id, field, i, token), i in text order.
_KEPT_TOKENS = f"""(SELECT u.row_id, u.field, u.i, coalesce(l.lemma, u.tok) AS token FROM (
    SELECT row_id, field, i, toks[i] AS tok FROM (
      SELECT row_id, 'text' AS field, {_split_tokens_sql('reviewText')} AS toks FROM reviews
      UNION ALL SELECT row_id, 'summary', {_split_tokens_sql('summary')} FROM reviews) t,
    range(1, len(toks) + 1) r(i)) u
  LEFT JOIN lemma_forms l ON l.form = u.tok
  WHERE u.tok NOT IN (SELECT word FROM stop_words))"""

_PROCESSED = f"""(SELECT r.row_id, r.asin,
    coalesce(string_agg(k.token, ' ' ORDER BY k.i) FILTER (WHERE k.field = 'text'), '') AS processed_text,
    coalesce(string_agg(k.token, ' ' ORDER BY k.i) FILTER (WHERE k.field = 'summary'), '')
      AS processed_summary
  FROM reviews r LEFT JOIN {_KEPT_TOKENS} k ON k.row_id = r.row_id GROUP BY r.row_id, r.asin)"""


REVIEW_TOKENS_FOLDED_SQL = f"""
SELECT row_id, field, CAST(row_number() OVER (PARTITION BY row_id, field ORDER BY i) - 1 AS INTEGER)
  AS pos, token FROM {_KEPT_TOKENS}"""


def review_tokens_folded(spark: SparkSession, folder: str) -> DataFrame:
    """One row per kept token of folded text and summary."""
    return to.token_rows(tb.reviews(spark, folder), token_resources(spark, folder), "folded")


TEXT_CACHE_FOLDED_SQL = f"SELECT row_id, processed_text, processed_summary FROM {_PROCESSED}"


def text_cache_folded(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Processed text keyed by row_id, written as a restartable cache and
    attached back to every review (missing rows as '')."""
    reviews = tb.reviews(spark, folder)
    cache = to.build_text_cache(reviews, token_resources(spark, folder),
                                path or work_path(spark, "text_cache_folded"), "folded")
    return to.attach_text_cache(reviews.select("row_id"), cache)


def text_cache_cased(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Cased, punctuated text tokenized into words, clitics and punctuation,
    stop words dropped (case-sensitively) and nouns lemmatized, cached by row."""
    reviews = tb.reviews(spark, folder)
    cache = to.build_text_cache(reviews, token_resources(spark, folder),
                                path or work_path(spark, "text_cache_cased"), "cased")
    return to.attach_text_cache(reviews.select("row_id"), cache)


PRODUCT_CORPUS_SQL = f"""
SELECT asin, string_agg(processed_text, ' ' ORDER BY row_id) AS corpus, count(*)::BIGINT AS reviews
FROM {_PROCESSED} GROUP BY asin"""


def product_corpus(spark: SparkSession, folder: str) -> DataFrame:
    return to.product_corpus(tb.reviews(spark, folder), token_resources(spark, folder))


TERM_COUNTS_SQL = f"""
WITH t AS (SELECT row_id, {_TERMS.format(c='reviewText')} AS toks FROM reviews)
SELECT row_id, term, count(*)::BIGINT AS n FROM (SELECT row_id, unnest({_NGRAMS}) AS term FROM t)
GROUP BY row_id, term"""


def term_counts(spark: SparkSession, folder: str) -> DataFrame:
    return vo.term_counts(tb.reviews(spark, folder))


def _label_totals_sql(ngrams_expr: str) -> str:
    return f"""(SELECT p.awesomeness, term, count(*) AS n FROM (
    SELECT asin, unnest({ngrams_expr}) AS term FROM (
      SELECT asin, {_TERMS.format(c='reviewText')} AS toks FROM reviews) x) r
  JOIN products p ON p.asin = r.asin WHERE p.awesomeness IS NOT NULL GROUP BY p.awesomeness, term)"""


_TOP_UNI = f"""(SELECT awesomeness, term, n, row_number() OVER (PARTITION BY awesomeness
  ORDER BY n DESC, term) AS rank FROM {_label_totals_sql('toks')} QUALIFY rank <= 50)"""

TOP_NGRAMS_BY_LABEL_SQL = f"""
SELECT awesomeness, CAST(rank AS INTEGER) AS rank, term, n::BIGINT AS n FROM (
  SELECT awesomeness, term, n, row_number() OVER (PARTITION BY awesomeness ORDER BY n DESC, term) AS rank
  FROM {_label_totals_sql(_NGRAMS)}) WHERE rank <= 50"""

TOP_TERMS_BY_LABEL_SQL = f"""
SELECT awesomeness, CAST(row_number() OVER (PARTITION BY awesomeness ORDER BY term) AS INTEGER)
  AS position, term, n::BIGINT AS n FROM {_TOP_UNI}"""

CLASS_EXCLUSIVE_TERMS_SQL = f"""
WITH top AS {_TOP_UNI},
ex AS (SELECT 0 AS s, term, n FROM top a WHERE awesomeness = 1
         AND term NOT IN (SELECT term FROM top WHERE awesomeness = 0)
       UNION ALL SELECT 1, term, n FROM top WHERE awesomeness = 0
         AND term NOT IN (SELECT term FROM top WHERE awesomeness = 1))
SELECT CAST(row_number() OVER (ORDER BY s, term) AS INTEGER) AS position,
  CASE WHEN s = 0 THEN 'positive' ELSE 'negative' END AS side, term, n::BIGINT AS n FROM ex"""

_VOCAB = f"""(SELECT term FROM ({CLASS_EXCLUSIVE_TERMS_SQL}))"""

IDF_WEIGHTS_SQL = f"""
WITH v AS {_VOCAB},
d AS (SELECT term, count(*) AS df FROM (SELECT DISTINCT row_id, unnest({_TERMS.format(c='reviewText')})
  AS term FROM reviews) GROUP BY term)
SELECT v.term, coalesce(d.df, 0)::BIGINT AS df,
  (ln((1 + (SELECT count(*) FROM reviews)) / (1 + coalesce(d.df, 0))) + 1)::DOUBLE AS idf
FROM v LEFT JOIN d ON d.term = v.term"""

REVIEW_TFIDF_SQL = f"""
WITH i AS ({IDF_WEIGHTS_SQL}),
c AS (SELECT row_id, term, count(*) AS n FROM (SELECT row_id, unnest({_TERMS.format(c='reviewText')})
  AS term FROM reviews) GROUP BY row_id, term),
w AS (SELECT c.row_id, c.term, c.n * i.idf AS w FROM c JOIN i ON i.term = c.term)
SELECT row_id, term, (w / sqrt(sum(w * w) OVER (PARTITION BY row_id)))::DOUBLE AS weight FROM w"""

PRODUCT_TFIDF_SQL = f"""
WITH rt AS ({REVIEW_TFIDF_SQL}),
rows AS (SELECT asin, count(*) AS k FROM reviews GROUP BY asin)
SELECT r.asin, rt.term, (sum(rt.weight) / any_value(rows.k))::DOUBLE AS value
FROM rt JOIN reviews r ON r.row_id = rt.row_id JOIN rows ON rows.asin = r.asin
GROUP BY r.asin, rt.term HAVING sum(rt.weight) > 0"""


def top_ngrams_by_label(spark: SparkSession, folder: str, k: int = 50) -> DataFrame:
    totals = vo.label_term_totals(tb.reviews(spark, folder), tb.products(spark, folder), ngrams=(1, 2))
    return vo.top_k(totals, k)


def _top_unigrams(spark: SparkSession, folder: str, k: int = 50) -> DataFrame:
    totals = vo.label_term_totals(tb.reviews(spark, folder), tb.products(spark, folder), ngrams=(1,))
    return vo.top_k(totals, k)


def top_terms_by_label(spark: SparkSession, folder: str, k: int = 50) -> DataFrame:
    return vo.alphabetical(_top_unigrams(spark, folder, k))


def class_exclusive_terms(spark: SparkSession, folder: str, k: int = 50) -> DataFrame:
    return vo.exclusive_terms(_top_unigrams(spark, folder, k))


def _idf_model(spark: SparkSession, folder: str) -> vo.IdfModel:
    vocab = vo.mine_vocabulary(tb.reviews(spark, folder), tb.products(spark, folder), ngrams=(1,))
    return vo.fit_idf(tb.reviews(spark, folder), vocab.terms)


def idf_weights(spark: SparkSession, folder: str) -> DataFrame:
    return vo.idf_table(_idf_model(spark, folder), spark)


def review_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    return vo.review_tfidf(tb.reviews(spark, folder), _idf_model(spark, folder))


def product_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    return vo.product_tfidf(tb.reviews(spark, folder), _idf_model(spark, folder))


def sentence_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Compound lexicon sentiment of every sentence piece of every review."""
    return so.sentence_scores(tb.reviews(spark, folder), lexicon(spark, folder))


def review_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Per review: mean sentence sentiment of the raw text and of the summary."""
    return so.review_scores(tb.reviews(spark, folder), lexicon(spark, folder)).drop("asin")


def _folded_scores(spark: SparkSession, folder: str) -> DataFrame:
    reviews = tb.reviews(spark, folder)
    res = token_resources(spark, folder)
    lex = lexicon(spark, folder)
    return so.review_scores(to.with_processed_text(reviews, res), lex, "processed_text", "processed_summary")


def product_mean_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: plain mean sentiment of folded, stop-word-free, lemmatized
    review text and summary."""
    return so.product_mean(_folded_scores(spark, folder))


def product_weighted_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: mean of sentiment x vote weight x image weight over its rows,
    on cased processed text and star-hinted processed summaries."""
    reviews = tb.reviews(spark, folder)
    res = token_resources(spark, folder)
    lex = lexicon(spark, folder)
    weight = (tx.vote_weight(tx.parse_votes("vote")) * tx.image_weight("image")).alias("w")
    scored = so.review_scores(to.with_processed_text(reviews, res, "cased"), lex, "processed_text",
                              tx.star_hint("processed_summary"), extra=(weight,))
    return so.product_mean(scored, F.col("w"))


def product_corpus_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    reviews = tb.reviews(spark, folder)
    res = token_resources(spark, folder)
    processed = to.with_processed_text(reviews, res).select("row_id", "asin", "processed_text")
    return so.corpus_sentiment(processed, lexicon(spark, folder))


def sentiment_scatter_bins(spark: SparkSession, folder: str, bins: int = 10) -> DataFrame:
    """Histogram of products' mean review versus summary sentiment, per label."""
    scores = so.product_mean(so.review_scores(tb.reviews(spark, folder), lexicon(spark, folder)))
    return so.scatter_bins(scores, tb.products(spark, folder), bins)
