"""SQL spellings, for DuckDB, of the current-review and text rules; the result queries of
the plan modules are built from them."""

# Current reviews: the latest delivery of each review_id.
CURRENT_REVIEWS = """cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) AS rn
    FROM product_reviews) WHERE rn = 1)"""

REVIEW_COLUMNS = "customer_id, review_id, product_id, star_rating, review_body"


def sentences(body: str) -> str:
    """Sentence list of ``body``: trim blanks, mark each end run followed by blanks, split."""
    trimmed = f"regexp_replace({body}, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g')"
    marked = f"regexp_replace({trimmed}, '([.!?]+[\"'')\\]]*)[ \\t\\r\\n]+', '\\1' || chr(31), 'g')"
    return f"list_filter(string_split({marked}, chr(31)), lambda s: s <> '')"


def normalized(sentence: str) -> str:
    return f"lower(regexp_replace({sentence}, '[^\\p{{L}}\\p{{N}}_ \\t\\r\\n]', '', 'g'))"


def tokens(text: str) -> str:
    return f"list_filter(regexp_split_to_array({text}, '[ \\t\\r\\n]+'), lambda s: s <> '')"


# Curated reviews at given thresholds (SQL expressions for tu and tp).
def curated(tu: str, tp: str) -> str:
    return f"""uc AS (SELECT customer_id, count(*) AS c FROM cur GROUP BY customer_id),
pc AS (SELECT product_id, count(*) AS c FROM cur GROUP BY product_id),
cs AS (SELECT cur.*, len({sentences('review_body')}) AS n_sentences FROM cur),
curated AS (
  SELECT * FROM cs
  WHERE customer_id IS NOT NULL AND review_body IS NOT NULL AND n_sentences >= 2
    AND customer_id IN (SELECT customer_id FROM uc WHERE c >= {tu})
    AND product_id IN (SELECT product_id FROM pc WHERE c >= {tp}))"""


MEDIAN_CURATED = curated("(SELECT median(c) FROM uc)", "(SELECT median(c) FROM pc)")
FIXED_CURATED = curated("1", "2")

# Sentences of curated reviews in a rating class.
CLASS_SENTENCES = f"""cls AS (
  SELECT product_id, CASE WHEN star_rating >= 4 THEN 'positive' ELSE 'negative' END AS polarity,
         review_id, CAST(u.pos AS INTEGER) AS sentence_pos, u.sentence
  FROM curated,
       LATERAL (SELECT unnest({sentences('review_body')}) AS sentence,
                       generate_subscripts({sentences('review_body')}, 1) AS pos) u
  WHERE star_rating >= 4 OR star_rating <= 2)"""

BUSIEST_PRODUCT = "(SELECT product_id FROM cur GROUP BY product_id ORDER BY count(*) DESC, product_id LIMIT 1)"


def pair_statistics(vectors: str, groups: list[str], ids: list[str]) -> str:
    """CTEs over a ``vectors`` CTE of (groups, ids, vector): every ordered pair with its cosine
    distance (``pairs``), then ``stats`` (n, avg_distance), ``means`` (per-row total and mean),
    ``centre`` (medoid) and ``neigh`` (ten nearest the centre) computed from the pairs."""
    g = ", ".join(groups)
    on = " AND ".join(f"a.{c} = b.{c}" for c in groups)
    ida = ", ".join(f"a.{c} AS {c}" for c in ids)
    idb = ", ".join(f"b.{c} AS n_{c}" for c in ids)
    idn = ", ".join(ids)
    same = " AND ".join(f"{c} = n_{c}" for c in ids)
    gm = ", ".join(f"m.{c}" for c in groups)
    jc = " AND ".join(f"m.{c} = c.{c}" for c in groups)
    cid = ", ".join(f"c.{c} AS c_{c}" for c in ids)
    not_centre = " AND ".join(f"n_{c} = c_{c}" for c in ids)
    nid = ", ".join(f"n_{c}" for c in ids)
    return f"""dense AS (SELECT {g}, {idn}, list_transform(vector, lambda x: coalesce(CAST(x AS DOUBLE), 0.0)) AS e
                FROM {vectors}),
padded AS (SELECT {g}, {idn}, list_resize(e, (SELECT max(len(e)) FROM dense), 0.0) AS e,
                  sqrt(list_inner_product(list_resize(e, (SELECT max(len(e)) FROM dense), 0.0),
                                          list_resize(e, (SELECT max(len(e)) FROM dense), 0.0))) AS nrm
           FROM dense),
pairs AS (SELECT {", ".join(f"a.{c}" for c in groups)}, {ida}, {idb}, a.nrm AS nrm, b.nrm AS n_nrm,
                 CASE WHEN a.nrm * b.nrm > 0
                      THEN least(greatest(1 - list_inner_product(a.e, b.e) / (a.nrm * b.nrm), 0.0), 2.0)
                      ELSE 0.0 END AS distance
          FROM padded a JOIN padded b ON {on}),
means AS (SELECT {g}, {idn}, any_value(nrm) AS nrm, count(*) AS n, sum(distance) AS total_distance,
                 CASE WHEN count(*) > 1 THEN sum(distance) / (count(*) - 1) END AS mean_distance
          FROM pairs GROUP BY {g}, {idn}),
stats AS (SELECT {g}, count(*) AS n,
                 CASE WHEN count(*) > 1 THEN sum(total_distance) / (count(*) * (count(*) - 1)) END AS avg_distance
          FROM means GROUP BY {g}),
centre AS (SELECT * EXCLUDE (rn) FROM (
             SELECT *, row_number() OVER (PARTITION BY {g} ORDER BY round(mean_distance, 9) NULLS FIRST, {idn}) AS rn
             FROM means WHERE nrm > 0) WHERE rn = 1),
neigh AS (SELECT * EXCLUDE (rn) FROM (
            SELECT m.*, row_number() OVER (PARTITION BY {gm} ORDER BY round(m.distance, 9), {", ".join(f"m.n_{c}" for c in ids)}) AS rn
            FROM (SELECT p.* FROM pairs p) m
            JOIN (SELECT {", ".join(f"c.{c}" for c in groups)}, {cid} FROM centre c) c ON {jc}
            WHERE {" AND ".join(f"m.{c} = c.c_{c}" for c in ids)} AND m.n_nrm > 0
              AND NOT ({" AND ".join(f"m.n_{c} = c.c_{c}" for c in ids)})) WHERE rn <= 10)"""
