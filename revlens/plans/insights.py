"""Jobs that explain reviews: their versions over time, late deliveries, abbreviations, typical words, themes,
fair ratings, periods of steady rating, suspicious reviewers, summaries, ratings by text and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import fairness, groups, history, periods, recommend, reviews as rv, sentences as st, summaries, text_rating, themes, words
from revlens.plans import sql_text as sq
from revlens.plans.common import class_sentences, class_tokens, curated, current, with_words
from revlens.plans.similarity import CLASS_GROUP, SENTENCE_ID, word_vector_encoder
from revlens.sources import tables


def review_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each review with its period, so that a report can be repeated as of a past date."""
    return history.review_versions(tables.read_feed(spark, tables_dir), tables.read_removals(spark, tables_dir))


def product_review_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews per product and week with the share delivered late, to watch load delay by category."""
    return history.review_velocity(tables.read_feed(spark, tables_dir), tables.read_catalog(spark, tables_dir))


def learn_abbreviations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Abbreviations that the reviews themselves use, for splitting sentences."""
    return words.learn_abbreviations(current(spark, tables_dir))


def polarity_typical_words(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For every product, the words that set its positive and its negative reviews apart."""
    return words.typical_words(class_tokens(spark, tables_dir), k)


def negative_sentence_themes(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """What reviewers complain about: themes of the sentences in curated negative reviews."""
    negative = rv.negative_reviews(curated(spark, tables_dir, keep_sentences=True))
    sentences = st.explode_sentences(negative, keep=["product_id"])
    encode = word_vector_encoder(tables.read_word_vectors(spark, tables_dir))
    vectors = encode(sentences, [*SENTENCE_ID, "product_id", "sentence"])
    return themes.sentence_themes(vectors, SENTENCE_ID, k).select(*SENTENCE_ID, "product_id", "sentence", "theme", "is_center")


def adjusted_product_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's rating without the habits of strict and generous reviewers, for fair rankings."""
    feed = tables.read_feed(spark, tables_dir)
    return fairness.adjusted_ratings(rv.latest_review_versions(feed, ["review_id", "product_id", "customer_id", "star_rating"]))


def suspicious_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How suspicious each customer is, by their own reviews taken down and those around them, to check first."""
    reviews = rv.latest_review_versions(tables.read_feed(spark, tables_dir), ["review_id", "product_id", "customer_id"])
    return fairness.suspicion(reviews, tables.read_removals(spark, tables_dir))


def product_rating_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each product's rating changed for good, such as after a new edition or a bad batch."""
    feed = tables.read_feed(spark, tables_dir)
    return periods.rating_periods(rv.latest_review_versions(feed, ["review_id", "product_id", "star_rating", "review_date"]))


def summarize_product_reviews(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Each product's positive and negative reviews in ``k`` of their own sentences, for a quick overview."""
    encode = word_vector_encoder(tables.read_word_vectors(spark, tables_dir))

    def vectors(tokens: DataFrame) -> DataFrame:
        # Sentences with the same words have the same vector, so each is encoded once.
        first = F.min(F.struct(*SENTENCE_ID, "sentence")).alias("first")
        sentences = tokens.groupBy(*CLASS_GROUP, "tokens").agg(F.count(F.lit(1)).alias("times"), first)
        return encode(sentences.select(*CLASS_GROUP, "times", "first.*"), [*CLASS_GROUP, *SENTENCE_ID, "sentence", "times"])

    small, large, _ = groups.by_size(class_sentences(spark, tables_dir), CLASS_GROUP)
    columns = [*CLASS_GROUP, "rank", *SENTENCE_ID, "sentence", "coverage"]
    chosen = summaries.summarize_small(vectors(with_words(small)), CLASS_GROUP, SENTENCE_ID, k).select(*columns)
    if large is None:
        return chosen
    return chosen.unionByName(summaries.summarize(vectors(with_words(large)), CLASS_GROUP, SENTENCE_ID, k).select(*columns))


def review_text_polarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How positive each review's text is, to place unrated reviews and find texts that contradict their stars."""
    return text_rating.text_polarity(current(spark, tables_dir), tables.read_word_vectors(spark, tables_dir))


def recommend_products(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` products that each customer would probably rate highest, and what the last ratings were predicted to be."""
    columns = ["review_id", "customer_id", "product_id", "star_rating", "loaded_at"]
    return recommend.recommend(rv.latest_review_versions(tables.read_feed(spark, tables_dir), columns), k)


# ---------------------------------------------------------------- result SQL (DuckDB)

REVIEW_VERSION_HISTORY_SQL = """WITH v AS (SELECT DISTINCT ON (review_id, loaded_at) * FROM product_reviews),
n AS (SELECT *, CAST(row_number() OVER w AS INTEGER) AS version, lead(loaded_at) OVER w AS following
      FROM v WINDOW w AS (PARTITION BY review_id ORDER BY loaded_at)),
r AS (SELECT review_id, min(removed_at) AS removed FROM review_removals GROUP BY review_id)
SELECT n.* EXCLUDE (following), least(following, removed) AS valid_to
FROM n LEFT JOIN r ON n.review_id = r.review_id WHERE removed IS NULL OR loaded_at < removed"""

PRODUCT_REVIEW_VELOCITY_SQL = f"""WITH {sq.CURRENT_REVIEWS},
f AS (SELECT review_id, min(loaded_at) AS arrived FROM product_reviews GROUP BY review_id),
w AS (SELECT cur.product_id, CAST(date_trunc('week', review_date) AS DATE) AS week_start, count(*) AS n_reviews,
             count(*) FILTER (arrived > review_date + INTERVAL 30 DAY) AS n_late
      FROM cur JOIN f ON cur.review_id = f.review_id WHERE review_date IS NOT NULL GROUP BY 1, 2)
SELECT w.product_id, week_start, c.product_category, n_reviews, n_late, n_late / n_reviews AS late_share,
       sum(n_late) OVER g / sum(n_reviews) OVER g AS category_late_share
FROM w LEFT JOIN product_catalog c ON w.product_id = c.product_id
WINDOW g AS (PARTITION BY c.product_category, week_start)"""

LEARN_ABBREVIATIONS_SQL = f"""WITH {sq.CURRENT_REVIEWS},
p AS (SELECT lower(x) AS x FROM (SELECT unnest(regexp_split_to_array(review_body, '[ \\t\\r\\n]+')) AS x FROM cur)
      WHERE regexp_full_match(x, '\\p{{L}}+(\\.\\p{{L}}+)*\\.?')),
s AS (SELECT avg(CAST(x LIKE '%.' AS INTEGER)) AS p FROM p),
c AS (SELECT rtrim(x, '.') AS w, count(*) FILTER (x LIKE '%.') AS a, count(*) FILTER (x NOT LIKE '%.') AS b FROM p GROUP BY 1),
m AS (SELECT w, a, b, length(replace(w, '.', '')) AS m, length(w) - length(replace(w, '.', '')) AS q FROM c WHERE a > 0)
SELECT * FROM (
  SELECT w AS abbreviation, a AS n_with_period, b AS n_without_period,
         2 * (a * ln(0.99 / p) + CASE WHEN b > 0 THEN b * ln(0.01 / (1 - p)) ELSE 0 END)
           * (q + 1) * exp(-m) * pow(CAST(m AS DOUBLE), -b) AS score
  FROM m, s) WHERE score >= 0.3"""

POLARITY_TYPICAL_WORDS_SQL = f"""WITH {sq.CURRENT_REVIEWS}, {sq.MEDIAN_CURATED}, {sq.CLASS_SENTENCES},
t AS (SELECT product_id, polarity, unnest({sq.tokens(sq.normalized('sentence'))}) AS word FROM cls),
n AS (SELECT product_id, polarity, word, count(*) AS x FROM t GROUP BY ALL),
z AS (SELECT product_id, polarity, sum(x) AS total FROM n GROUP BY ALL),
b AS (SELECT z.product_id, z.polarity, n.word, n.x, coalesce(o.x, 0) AS y, z.total AS x_all, y.total AS y_all
      FROM n JOIN z USING (product_id, polarity) JOIN z y ON y.product_id = n.product_id AND y.polarity <> n.polarity
      LEFT JOIN n o ON o.product_id = n.product_id AND o.polarity <> n.polarity AND o.word = n.word),
s AS (SELECT *, round(2 * (x * ln(x / ((x + y) / (x_all + y_all) * x_all))
                + CASE WHEN y > 0 THEN y * ln(y / ((x + y) / (x_all + y_all) * y_all)) ELSE 0 END), 6) AS score
      FROM b WHERE x * y_all > y * x_all)
SELECT product_id, polarity, CAST(rk AS INTEGER) AS rank, word, x AS n_class, y AS n_other, score
FROM (SELECT *, row_number() OVER (PARTITION BY product_id, polarity ORDER BY score DESC, word) AS rk FROM s) WHERE rk <= 10"""
