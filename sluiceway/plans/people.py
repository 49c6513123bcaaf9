"""Jobs over ``people``: profiles with a gender label, used for ranking and classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluiceway.operators.vectors import class_centroids, nearest_centroid, nearest_neighbours
from sluiceway.sources.tables import read_table

FEATURES = ["height", "weight", "face"]
PROFILE_VECTOR = ["height", "weight", "face", "score"]


def _people(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "people")


def _with_features(df: DataFrame, cols=FEATURES) -> DataFrame:
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond)


def _labelled(spark: SparkSession, folder: str) -> DataFrame:
    return (_with_features(_people(spark, folder)).where(F.col("gender").isNotNull())
            .withColumn("gender", F.lower("gender")))


def _unlabelled(spark: SparkSession, folder: str) -> DataFrame:
    return _with_features(_people(spark, folder)).where(F.col("gender").isNull())


def top_scores_per_city(spark: SparkSession, folder: str) -> DataFrame:
    """The two highest-scoring people of each city (id breaks ties; ties never add rows)."""
    w = Window.partitionBy("city").orderBy(F.col("score").desc(), F.col("id").asc())
    ranked = (_people(spark, folder).where(F.col("score").isNotNull())
              .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= 2))
    return ranked.select("city", F.col("rank").cast("int"), "id", "name", "score")


TOP_SCORES_PER_CITY_SQL = """
WITH r AS (SELECT city, row_number() OVER (PARTITION BY city ORDER BY score DESC, id ASC) AS rank, id, name, score
           FROM people WHERE score IS NOT NULL)
SELECT city, CAST(rank AS INTEGER) AS rank, id, name, score FROM r WHERE rank <= 2
"""


def gender_score_totals(spark: SparkSession, folder: str) -> DataFrame:
    """People, score sum and largest age per lower-cased gender (null is its own group)."""
    return (_people(spark, folder).groupBy(F.lower("gender").alias("gender"))
            .agg(F.count(F.lit(1)).alias("people"), F.sum("score").alias("score_sum"),
                 F.max("age").alias("max_age")))


GENDER_SCORE_TOTALS_SQL = """
SELECT lower(gender) AS gender, count(*) AS people, sum(score) AS score_sum, max(age) AS max_age FROM people GROUP BY 1
"""


def mean_or_zero(value: str, out: str) -> list:
    """Mergeable mean: a sum and a count combined after the shuffle; 0.0 when nothing was counted."""
    return [F.count(value).alias(f"{out}_count"),
            F.coalesce(F.try_divide(F.sum(value), F.count(value)), F.lit(0.0)).alias(out)]


def city_average_score(spark: SparkSession, folder: str) -> DataFrame:
    """Average non-null score per city, 0.0 for a city without scores."""
    out = _people(spark, folder).groupBy("city").agg(*mean_or_zero("score", "avg_score"))
    return out.select("city", F.col("avg_score_count").alias("scored"), "avg_score")


CITY_AVERAGE_SCORE_SQL = """
SELECT city, count(score) AS scored, coalesce(sum(score) / nullif(count(score), 0), 0.0) AS avg_score
FROM people GROUP BY city
"""


def gender_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Mean height, weight and face per labelled gender, rounded half up to 2 decimals."""
    return class_centroids(_labelled(spark, folder), "gender", FEATURES).select("gender", "members", *FEATURES)


_TRAIN = """
WITH t AS (SELECT id, lower(gender) AS g, height, weight, face FROM people
           WHERE gender IS NOT NULL AND height IS NOT NULL AND weight IS NOT NULL AND face IS NOT NULL),
q AS (SELECT id, height, weight, face FROM people
      WHERE gender IS NULL AND height IS NOT NULL AND weight IS NOT NULL AND face IS NOT NULL)
"""

GENDER_CENTROIDS_SQL = _TRAIN + """
SELECT g AS gender, count(*) AS members, round(avg(height), 2) AS height, round(avg(weight), 2) AS weight,
       round(avg(face), 2) AS face FROM t GROUP BY g
"""


def nearest_centroid_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Each unlabelled profile labelled by the closest rounded gender centroid."""
    centroids = class_centroids(_labelled(spark, folder), "gender", FEATURES)
    scored = nearest_centroid(_unlabelled(spark, folder), centroids, "gender", FEATURES)
    return scored.select("id", "predicted", "distance")


NEAREST_CENTROID_GENDER_SQL = _TRAIN + """
, c AS (SELECT g, round(avg(height), 2) AS h, round(avg(weight), 2) AS w, round(avg(face), 2) AS f FROM t GROUP BY g),
d AS (SELECT q.id, c.g, sqrt(pow(q.height - c.h, 2) + pow(q.weight - c.w, 2) + pow(q.face - c.f, 2)) AS dist FROM q, c),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY dist, g) AS rn FROM d)
SELECT id, g AS predicted, dist AS distance FROM r WHERE rn = 1
"""


def nearest_neighbour_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Each unlabelled profile labelled by its single nearest labelled profile (exact)."""
    train = _labelled(spark, folder).select("id", *FEATURES, "gender")
    found = nearest_neighbours(_unlabelled(spark, folder).select("id", *FEATURES), train, "id", "id",
                               FEATURES, k=1, out_pid="neighbour_id")
    return found.select("id", "neighbour_id", F.col("n_gender").alias("predicted"), "distance")


NEAREST_NEIGHBOUR_GENDER_SQL = _TRAIN + """
, d AS (SELECT q.id, t.id AS nid, t.g, sqrt(pow(q.height - t.height, 2) + pow(q.weight - t.weight, 2)
        + pow(q.face - t.face, 2)) AS dist FROM q, t),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY dist, nid) AS rn FROM d)
SELECT id, nid AS neighbour_id, g AS predicted, dist AS distance FROM r WHERE rn = 1
"""


def profile_cosine_top3(spark: SparkSession, folder: str) -> DataFrame:
    """For every profile, the three most cosine-similar other profiles of its city.

    Cosine similarity orders like the distance between unit vectors, so the exact
    neighbour search runs on normalised vectors and the similarity is then computed
    from the stored values.  All-zero vectors have no direction and take no part.
    """
    rows = _with_features(_people(spark, folder), PROFILE_VECTOR).select("id", "city", *PROFILE_VECTOR)
    norm = F.sqrt(sum((F.col(c) * F.col(c) for c in PROFILE_VECTOR), F.lit(0.0)))
    rows = rows.withColumn("__norm", norm).where(F.col("__norm") > 0)
    unit = rows.select("id", "city", *[(F.col(c) / F.col("__norm")).alias(f"u_{c}") for c in PROFILE_VECTOR],
                       *[F.col(c).alias(f"raw_{c}") for c in PROFILE_VECTOR])
    ufeat = [f"u_{c}" for c in PROFILE_VECTOR]
    dot = sum((F.col(f"q_raw_{c}") * F.col(f"p_raw_{c}") for c in PROFILE_VECTOR), F.lit(0.0))
    qn = F.sqrt(sum((F.col(f"q_raw_{c}") * F.col(f"q_raw_{c}") for c in PROFILE_VECTOR), F.lit(0.0)))
    pn = F.sqrt(sum((F.col(f"p_raw_{c}") * F.col(f"p_raw_{c}") for c in PROFILE_VECTOR), F.lit(0.0)))
    similarity = dot / (qn * pn)
    # Chord length between unit vectors: a monotone function of the similarity.
    chord = F.sqrt(F.greatest(F.lit(0.0), 2.0 - 2.0 * similarity))
    feats = ufeat + [f"raw_{c}" for c in PROFILE_VECTOR]
    found = nearest_neighbours(unit.select("id", "city", *feats), unit.select("id", "city", *feats),
                               "id", "id", ufeat, k=3, groups=["city"], exclude_self=True, out_pid="other_id",
                               distance=chord, query_extra=[f"raw_{c}" for c in PROFILE_VECTOR],
                               keep={"similarity": similarity})
    return found.select("id", "rank", "other_id", "similarity")


PROFILE_COSINE_TOP3_SQL = """
WITH v AS (SELECT id, city, height AS a, weight AS b, face AS c, score AS d FROM people
           WHERE height IS NOT NULL AND weight IS NOT NULL AND face IS NOT NULL AND score IS NOT NULL
             AND (height <> 0 OR weight <> 0 OR face <> 0 OR score <> 0)),
p AS (SELECT x.id, y.id AS other_id,
        (x.a * y.a + x.b * y.b + x.c * y.c + x.d * y.d)
        / (sqrt(x.a * x.a + x.b * x.b + x.c * x.c + x.d * x.d) * sqrt(y.a * y.a + y.b * y.b + y.c * y.c + y.d * y.d))
        AS similarity
      FROM v x JOIN v y ON x.city = y.city AND x.id <> y.id),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY similarity DESC, other_id ASC) AS rank FROM p)
SELECT id, CAST(rank AS INTEGER) AS rank, other_id, similarity FROM r WHERE rank <= 3
"""
