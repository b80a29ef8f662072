"""Spread, centre and neighbour reports over sentence vectors and the shared vector table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.text import DEFAULT_ABBREVIATIONS
from revlens.operators import embed as em
from revlens.operators import groups
from revlens.operators import sentences as st
from revlens.operators.group_reports import report_groups, report_small
from revlens.operators.similarity import GroupSpread, average_distances
from revlens.plans import sql_text as sq
from revlens.plans.common import busiest_product, class_sentences, curated, current
from revlens.session import SENTENCES_PER_TASK, dealt, work_dir
from revlens.sources import tables, tsv

SENTENCE_ID = ["review_id", "sentence_pos"]
CLASS_GROUP = ["product_id", "polarity"]

REPORT_COLUMNS = [
    "product_id", "polarity", "n", "avg_distance", "center_review_id", "center_pos",
    "center_sentence", "rank", "neighbour_review_id", "neighbour_pos", "neighbour_sentence", "distance",
]


# ---------------------------------------------------------------- sentence encoders


class Encoder:
    """A sentence encoder: ``encoder(sentences, keys)`` returns ``(*keys, vector)``, and
    ``encoder.dim`` is the vector length."""

    dim: int

    def __call__(self, sentences: DataFrame, keys: list) -> DataFrame:
        raise NotImplementedError

    def report(self, sentences: DataFrame, k: int) -> DataFrame:
        """The report of small classes, each whole in one task."""
        return report_small(self(sentences, [*CLASS_GROUP, *SENTENCE_ID, "sentence"]), CLASS_GROUP, SENTENCE_ID, self.dim, k)


class ListEncoder(Encoder):
    """An encoder that takes lists of sentences too. Classes are gathered as text, as Spark forgets how rows
    are dealt when Python functions run, and would move all vectors."""

    def report(self, sentences, k):
        inputs = self.inputs(sentences)
        read = [F.collect_list(c).alias(c) for c in inputs.columns if c in ("sentence", "tokens")]
        classes = inputs.groupBy(*CLASS_GROUP).agg(F.collect_list(F.struct(*SENTENCE_ID, "sentence")).alias("rows"), *read)
        return report_groups(self.encoded(classes, [*CLASS_GROUP, "rows"]), CLASS_GROUP, SENTENCE_ID, self.dim, k)

    def __call__(self, sentences, keys):
        return self.encoded(self.inputs(sentences), keys)

    def inputs(self, sentences: DataFrame) -> DataFrame:
        """Sentences with the columns that ``encoded`` reads."""
        return st.with_tokens(sentences)

    def encoded(self, inputs: DataFrame, keys: list) -> DataFrame:
        """``(*keys, vector)`` of sentences, or of lists of them."""
        raise NotImplementedError


class WordVectorEncoder(Encoder):
    """The mean pretrained vector of each sentence's tokens. Sentences equal in the columns ``together`` end in one task."""

    def __init__(self, word_vectors: DataFrame, together: Sequence[str] = ()):
        self.word_vectors = word_vectors
        self.together = together
        self.rows, self.dim = em.word_table_shape(word_vectors)

    def __call__(self, sentences, keys):
        return em.embed_with_word_vectors(st.with_tokens(sentences), self.word_vectors, keys,
                                          self.dim, self.rows, together=self.together)


class HashingEncoder(ListEncoder):
    def __init__(self, dim: int = 64):
        self.dim = dim

    def encoded(self, inputs, keys):
        return em.embed_hashed(inputs, keys, self.dim)


class ModelEncoder(ListEncoder):
    """Backed by a user-supplied sentence model (see ``embed_pretrained``)."""

    def __init__(self, make_predict_fn, dim: int):
        self.make_predict_fn = make_predict_fn
        self.dim = dim

    def inputs(self, sentences):
        return sentences

    def encoded(self, inputs, keys):
        return em.embed_pretrained(inputs, self.make_predict_fn, self.dim, keys)


class SparseHashingEncoder(ListEncoder):
    """Signed feature hashing into sparse vectors, for many elements of which a sentence uses few."""

    def __init__(self, dim: int = 512):
        self.dim = dim

    def encoded(self, inputs, keys):
        return em.embed_hashed(inputs, keys, self.dim, sparse=True)


def word_vector_encoder(word_vectors: DataFrame, together: Sequence[str] = ()) -> Encoder:
    return WordVectorEncoder(word_vectors, together)


def hashing_encoder(dim: int = 64) -> Encoder:
    return HashingEncoder(dim)


def model_encoder(make_predict_fn, dim: int) -> Encoder:
    return ModelEncoder(make_predict_fn, dim)


def embed_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sentence of every current review as its mean pretrained word vector."""
    sentences = st.index_sentences(current(spark, tables_dir))
    encode = word_vector_encoder(tables.read_word_vectors(spark, tables_dir))
    return encode(sentences, SENTENCE_ID)


def hash_embed_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    sentences = st.index_sentences(current(spark, tables_dir))
    return hashing_encoder()(sentences, SENTENCE_ID)


# ---------------------------------------------------------------- class reports


def similarity_report(vectors: DataFrame, group_cols: list, k: int = 10, dim: int | None = None,
                      group_bound: int | None = None) -> DataFrame:
    """Per group of sentence vectors: n, average distance, centre and up to ``k`` neighbours.

    ``vectors`` holds ``group_cols``, ``review_id``, ``sentence_pos``, ``sentence`` and
    ``vector``. One row per (group, rank); a group without neighbours keeps one row with null
    rank and neighbour columns, and centre columns are null when it has no non-zero vector.
    """
    spread = GroupSpread(vectors, group_cols, SENTENCE_ID, dim=dim, group_bound=group_bound)
    stats = spread.class_avg_distance()
    centre = spread.centers().select(
        *group_cols, F.col("review_id").alias("center_review_id"),
        F.col("sentence_pos").alias("center_pos"), F.col("sentence").alias("center_sentence"))
    near = spread.neighbours(k).select(
        *group_cols, "rank", F.col("review_id").alias("neighbour_review_id"),
        F.col("sentence_pos").alias("neighbour_pos"), F.col("sentence").alias("neighbour_sentence"),
        "distance")
    return stats.join(centre, group_cols, "left").join(near, group_cols, "left")


def encoder_similarity_report(spark: SparkSession, tables_dir: str, product_id: str | None = None, k: int = 10,
                              encoder=None, curated_table: DataFrame | None = None,
                              abbreviations: Sequence[str] = ()) -> DataFrame:
    """Both rating classes of one product (default: the busiest product).

    The report starts from ``curated_table`` where there is one; else the feed is curated first.
    """
    p = product_id if product_id is not None else busiest_product(spark, tables_dir, curated_table)
    sentences = class_sentences(spark, tables_dir, p, curated_table, abbreviations)
    # One product has at most two rating classes.
    return _class_report(spark, tables_dir, sentences, k, encoder, group_bound=2)


def encoder_similarity_all_products(spark: SparkSession, tables_dir: str, k: int = 10, encoder=None,
                                    curated_table: DataFrame | None = None, abbreviations: Sequence[str] = ()) -> DataFrame:
    """Both rating classes of every curated product.

    Sentences of small classes are gathered while they are text, and each class is reported in one go.
    Only large classes have their vectors stored.
    """
    small, large, n = groups.by_size(class_sentences(spark, tables_dir, None, curated_table, abbreviations), CLASS_GROUP)
    encode = encoder or word_vector_encoder(tables.read_word_vectors(spark, tables_dir), together=CLASS_GROUP)
    report = encode.report(small, k)
    parts = {"review_id": "review_id", "pos": "sentence_pos", "sentence": "sentence"}
    report = report.select("*", *(F.col(f"{row}.{column}").alias(f"{row}_{name}")
                                  for row in ("center", "neighbour") for name, column in parts.items())).select(*REPORT_COLUMNS)
    if large is None:
        return report
    large = dealt(large, large.count(), "review_id", per_task=SENTENCES_PER_TASK)
    return report.unionByName(_class_report(spark, tables_dir, large, k, encoder, group_bound=n))


def _class_report(spark, tables_dir, sentences, k, encoder, group_bound=None) -> DataFrame:
    encode = encoder or word_vector_encoder(tables.read_word_vectors(spark, tables_dir))
    vectors = encode(sentences, [*CLASS_GROUP, *SENTENCE_ID, "sentence"])
    return similarity_report(vectors, CLASS_GROUP, k, dim=encode.dim, group_bound=group_bound).select(*REPORT_COLUMNS)


def curated_table_similarity_report(spark: SparkSession, tables_dir: str, curated_path: str | None = None, k: int = 10,
                                    dim: int = 512, abbreviations: Sequence[str] = DEFAULT_ABBREVIATIONS) -> DataFrame:
    """The report of every product from a curated table in tab-separated lines.

    Without ``curated_path`` the feed is curated and written first. Either way only the lines are read,
    so later reports can start from the same table. Sentences don't end after ``abbreviations``, in
    curation as in the report, and are hashed into vectors of ``dim`` elements.
    """
    if curated_path is None:
        curated_path = work_dir(spark, "curated-table")
        tsv.write_curated_tsv(curated(spark, tables_dir, abbreviations=abbreviations), curated_path)
    return encoder_similarity_all_products(spark, tables_dir, k, SparseHashingEncoder(dim),
                                           tsv.read_curated_tsv(spark, curated_path), abbreviations)


def embed_sentences_pretrained(spark: SparkSession, tables_dir: str, make_predict_fn=None,
                               dim: int = 64, k: int = 10) -> DataFrame:
    """The all-products report with a user-supplied sentence model, run in Arrow batches.

    Without a model it uses a file-free hashing model, which gives the same vectors as
    ``hash_embed_sentences``.
    """
    encode = model_encoder(make_predict_fn or em.hashing_model(dim), dim)
    return encoder_similarity_all_products(spark, tables_dir, k, encode)


def polarity_spread_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product with two or more sentences in both classes: how much more varied its
    positive sentences are than its negative ones."""
    encode = word_vector_encoder(tables.read_word_vectors(spark, tables_dir))
    vectors = encode(class_sentences(spark, tables_dir), [*CLASS_GROUP, *SENTENCE_ID])
    stats = average_distances(vectors, CLASS_GROUP, encode.dim)
    pos, neg = F.col("polarity") == "positive", F.col("polarity") == "negative"
    wide = stats.groupBy("product_id").agg(
        F.max(F.when(pos, F.col("n"))).alias("pos_n"),
        F.max(F.when(neg, F.col("n"))).alias("neg_n"),
        F.max(F.when(pos, F.col("avg_distance"))).alias("pos_avg"),
        F.max(F.when(neg, F.col("avg_distance"))).alias("neg_avg"),
    )
    wide = wide.where((F.col("pos_n") >= 2) & (F.col("neg_n") >= 2))
    return wide.withColumn("gap", F.col("pos_avg") - F.col("neg_avg"))


def customer_sentence_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How varied each curated user's sentences are across all their reviews."""
    cur = curated(spark, tables_dir, keep_sentences=True)
    sentences = st.explode_sentences(cur, keep=["customer_id"])
    encode = word_vector_encoder(tables.read_word_vectors(spark, tables_dir))
    vectors = encode(sentences, ["customer_id", *SENTENCE_ID])
    return average_distances(vectors, ["customer_id"], encode.dim)


# ---------------------------------------------------------------- the shared vector table


def labelled_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(label, vec_id, vector)`` of the shared vector table, rows without label or vector left out."""
    emb = tables.read_embeddings(spark, tables_dir)
    return emb.where(F.col("label").isNotNull() & F.col("embedding").isNotNull()).select(
        "label", "vec_id", F.col("embedding").alias("vector"))


def _label_spread(spark, tables_dir) -> GroupSpread:
    return GroupSpread(labelled_vectors(spark, tables_dir), ["label"], ["vec_id"])


def class_avg_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _label_spread(spark, tables_dir).class_avg_distance()


def total_distance_per_sentence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _label_spread(spark, tables_dir).total_distance()


def mean_distance_per_sentence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _label_spread(spark, tables_dir).mean_distance()


def class_center(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _label_spread(spark, tables_dir).centers().select("label", "vec_id", "mean_distance")


def center_neighbours(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return _label_spread(spark, tables_dir).neighbours(k).select("label", "rank", "vec_id", "distance")


def embedding_class_report(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """One row per label: spread, centre and the neighbour ids in rank order."""
    spread = _label_spread(spark, tables_dir)
    centre = spread.centers().select("label", F.col("vec_id").alias("center_id"), "mean_distance")
    near = spread.neighbours(k).groupBy("label").agg(
        F.array_sort(F.collect_list(F.struct("rank", "vec_id"))).alias("_ranked"))
    out = spread.class_avg_distance().join(centre, "label", "left").join(near, "label", "left")
    ids = F.coalesce(F.transform("_ranked", lambda r: r["vec_id"]), F.array().cast("array<bigint>"))
    return out.select("label", "n", "avg_distance", "center_id", "mean_distance", ids.alias("neighbour_ids"))


# ---------------------------------------------------------------- result SQL (DuckDB)

_EMB = ("emb AS (SELECT label, vec_id, embedding AS vector FROM embeddings "
        "WHERE label IS NOT NULL AND embedding IS NOT NULL)")
_PAIRS = f"WITH {_EMB}, {sq.pair_statistics('emb', ['label'], ['vec_id'])}"

CLASS_AVG_DISTANCE_SQL = f"{_PAIRS} SELECT label, n, avg_distance FROM stats"
TOTAL_DISTANCE_PER_SENTENCE_SQL = f"{_PAIRS} SELECT label, vec_id, n, total_distance FROM means"
MEAN_DISTANCE_PER_SENTENCE_SQL = f"{_PAIRS} SELECT label, vec_id, mean_distance FROM means"
CLASS_CENTER_SQL = f"{_PAIRS} SELECT label, vec_id, mean_distance FROM centre"
CENTER_NEIGHBOURS_SQL = (f"{_PAIRS} SELECT label, CAST(rn AS INTEGER) AS rank, n_vec_id AS vec_id, distance "
                         "FROM (SELECT *, row_number() OVER (PARTITION BY label ORDER BY round(distance, 9), n_vec_id) AS rn FROM neigh)")
EMBEDDING_CLASS_REPORT_SQL = f"""{_PAIRS}
SELECT s.label, s.n, s.avg_distance, c.vec_id AS center_id, c.mean_distance,
       coalesce(nb.ids, CAST([] AS BIGINT[])) AS neighbour_ids
FROM stats s LEFT JOIN centre c ON s.label = c.label
LEFT JOIN (SELECT label, list(n_vec_id ORDER BY round(distance, 9), n_vec_id) AS ids FROM neigh GROUP BY label) nb
  ON s.label = nb.label"""

_CLASS_VECTORS = f"""WITH {sq.CURRENT_REVIEWS}, {sq.MEDIAN_CURATED}, {sq.CLASS_SENTENCES},
tok AS (SELECT product_id, polarity, review_id, sentence_pos, sentence,
               unnest({sq.tokens(sq.normalized('sentence'))}) AS word FROM cls),
kv AS (SELECT t.*, w.vector FROM tok t JOIN word_vectors w ON t.word = w.word),
el AS (SELECT review_id, sentence_pos, r.i, avg(CAST(vector[r.i] AS DOUBLE)) AS x
       FROM kv, range(1, (SELECT max(len(vector)) FROM word_vectors) + 1) r(i) GROUP BY ALL),
ev AS (SELECT review_id, sentence_pos, list(x ORDER BY i) AS vector FROM el GROUP BY ALL),
sv AS (SELECT c.product_id, c.polarity, c.review_id, c.sentence_pos, c.sentence,
              coalesce(ev.vector, list_resize(CAST([] AS DOUBLE[]), (SELECT max(len(vector)) FROM word_vectors), 0.0)) AS vector
       FROM cls c LEFT JOIN ev ON c.review_id = ev.review_id AND c.sentence_pos = ev.sentence_pos)"""


def _report_sql(where: str) -> str:
    stats = sq.pair_statistics("sv_sel", ["product_id", "polarity"], ["review_id", "sentence_pos"])
    return f"""{_CLASS_VECTORS}, sv_sel AS (SELECT * FROM sv {where}), {stats}
SELECT s.product_id, s.polarity, s.n, s.avg_distance,
       c.review_id AS center_review_id, c.sentence_pos AS center_pos, cs.sentence AS center_sentence,
       CAST(nb.rk AS INTEGER) AS rank, nb.n_review_id AS neighbour_review_id, nb.n_sentence_pos AS neighbour_pos,
       ns.sentence AS neighbour_sentence, nb.distance
FROM stats s
LEFT JOIN centre c ON s.product_id = c.product_id AND s.polarity = c.polarity
LEFT JOIN sv_sel cs ON cs.review_id = c.review_id AND cs.sentence_pos = c.sentence_pos
LEFT JOIN (SELECT *, row_number() OVER (PARTITION BY product_id, polarity
                                        ORDER BY round(distance, 9), n_review_id, n_sentence_pos) AS rk FROM neigh) nb
  ON s.product_id = nb.product_id AND s.polarity = nb.polarity
LEFT JOIN sv_sel ns ON ns.review_id = nb.n_review_id AND ns.sentence_pos = nb.n_sentence_pos"""


ENCODER_SIMILARITY_REPORT_SQL = _report_sql(f"WHERE product_id = {sq.BUSIEST_PRODUCT}")
ENCODER_SIMILARITY_ALL_PRODUCTS_SQL = _report_sql("")
EMBED_SENTENCES_SQL = f"""WITH {sq.CURRENT_REVIEWS},
idx AS (SELECT review_id, CAST(u.pos AS INTEGER) AS sentence_pos, u.sentence FROM cur,
        LATERAL (SELECT unnest({sq.sentences('review_body')}) AS sentence,
                        generate_subscripts({sq.sentences('review_body')}, 1) AS pos) u),
tok AS (SELECT review_id, sentence_pos, unnest({sq.tokens(sq.normalized('sentence'))}) AS word FROM idx),
kv AS (SELECT t.*, w.vector FROM tok t JOIN word_vectors w ON t.word = w.word),
el AS (SELECT review_id, sentence_pos, r.i, avg(CAST(vector[r.i] AS DOUBLE)) AS x
       FROM kv, range(1, (SELECT max(len(vector)) FROM word_vectors) + 1) r(i) GROUP BY ALL),
ev AS (SELECT review_id, sentence_pos, list(x ORDER BY i) AS vector FROM el GROUP BY ALL)
SELECT i.review_id, i.sentence_pos,
       coalesce(ev.vector, list_resize(CAST([] AS DOUBLE[]), (SELECT max(len(vector)) FROM word_vectors), 0.0)) AS vector
FROM idx i LEFT JOIN ev ON i.review_id = ev.review_id AND i.sentence_pos = ev.sentence_pos"""
POLARITY_SPREAD_GAP_SQL = f"""{_CLASS_VECTORS}, {sq.pair_statistics("sv", ["product_id", "polarity"], ["review_id", "sentence_pos"])}
SELECT p.product_id, p.n AS pos_n, q.n AS neg_n, p.avg_distance AS pos_avg, q.avg_distance AS neg_avg,
       p.avg_distance - q.avg_distance AS gap
FROM stats p JOIN stats q ON p.product_id = q.product_id AND p.polarity = 'positive' AND q.polarity = 'negative'
WHERE p.n >= 2 AND q.n >= 2"""
