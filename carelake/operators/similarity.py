"""Similar-cohort search over an index of encounters written as six key=value parts.

Similarity of two encounters is the number of identical parts (0..6); neighbours rank by
similarity, then by smaller encounter id. The search is exact and never forms all pairs:

Encounters with the same text have the same neighbours but for themselves, so each distinct text is
searched once, for its k + 1 nearest, and its encounters take the first k that are not themselves.

For every subset S of the six fields (64 subsets, the empty one included), index rows are
grouped by their values on S and each group keeps only its k + 1 smallest ids. One of a text's k + 1
nearest, c, shares exactly some fields E with it, so c lies in the text's group for E; if c were not
among that group's k + 1 smallest ids, k + 1 other members with smaller ids and similarity at least |E|
would all rank before it. Hence the nearest lie among at most 64 * (k + 1) candidates a text, found by an
equi-join on (subset, values). Each field has few values, so the texts are far fewer than the
encounters of a large index; where all differ, the cost is still linear in the index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.operators.reference_sql import ACTIVE_PER_ROW_SQL, with_base

# The six parts of an index text, in order: (key, gold column).
INDEX_FIELDS = [("los", "time_in_hospital"), ("visits", "total_visits"), ("meds", "active_med_count"),
                ("gender", "gender"), ("age", "age"), ("inpatient", "number_inpatient")]
PART_SEPARATOR = " | "
NEIGHBOURS = 5
_ABSENT = "*"


def encounter_vector_index(gold: DataFrame) -> DataFrame:
    """(encounter_id, text, readmit_30d) with text 'los=A | visits=B | ...', empty values for nulls."""
    parts = [F.concat(F.lit(f"{k}="), F.coalesce(F.col(c).cast("string"), F.lit(""))) for k, c in INDEX_FIELDS]
    return gold.select("encounter_id", F.concat_ws(PART_SEPARATOR, *parts).alias("text"),
                       F.col("readmit_30d").cast("int").alias("readmit_30d"))


def with_vectors(index: DataFrame) -> DataFrame:
    """The index with ``vector``: the six parts of the text, each as a whole number of its own."""
    return index.withColumn("vector", F.transform(F.split("text", r" \| "), lambda part: F.xxhash64(part)))


def index_parts(index: DataFrame) -> DataFrame:
    """The index with its text split back into the six parts (the vector form: a function of text)."""
    return index.select("encounter_id", "readmit_30d", F.split("text", r" \| ").alias("parts"))


def _subset_keys(parts: Column) -> Column:
    """Array of (mask, key): for each subset of the six positions, the parts inside it joined."""
    def key(mask: Column) -> Column:
        return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(len(INDEX_FIELDS) - 1)), lambda i: F.when(
            F.floor(mask / F.pow(F.lit(2), i)) % 2 == 1, F.element_at(parts, i + 1)).otherwise(F.lit(_ABSENT))),
            "\u0001")
    masks = F.sequence(F.lit(0), F.lit(2 ** len(INDEX_FIELDS) - 1))
    return F.transform(masks, lambda m: F.struct(m.alias("mask"), key(m).alias("key")))


def _similarity(a: Column, b: Column) -> Column:
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)).cast("int")


def nearest(texts: DataFrame | None, index: DataFrame, k: int) -> DataFrame:
    """(parts, near): the k indexed encounters nearest to each text, as (rank, neighbour, similarity, readmit_30d).

    ``texts`` holds the distinct ``parts`` to search for; None means every text of the index.
    """
    smallest = Window.partitionBy("parts").orderBy("encounter_id")
    members = (index_parts(index).select("*", F.row_number().over(smallest).alias("_r")).where(F.col("_r") <= k)
               .select("parts", "readmit_30d", F.col("encounter_id").alias("neighbour")))
    texts = members.select("parts").distinct() if texts is None else texts
    wanted = texts.select("parts", F.inline(_subset_keys(F.col("parts"))))
    head_order = Window.partitionBy("mask", "key").orderBy("neighbour")
    heads = (members.select("neighbour", "readmit_30d", F.col("parts").alias("_np"), F.inline(_subset_keys(F.col("parts"))))
             .select("*", F.row_number().over(head_order).alias("_r")).where(F.col("_r") <= k).drop("_r"))
    # A neighbour counts in the group of exactly the fields it shares, so it is found once.
    found = (wanted.join(heads, ["mask", "key"]).withColumn("similarity", _similarity(F.col("parts"), F.col("_np")))
             .where(F.bit_count("mask") == F.col("similarity")))
    rank = Window.partitionBy("parts").orderBy(F.desc("similarity"), "neighbour")
    ranked = found.select("*", F.row_number().over(rank).alias("rank")).where(F.col("rank") <= k)
    return ranked.groupBy("parts").agg(
        F.array_sort(F.collect_list(F.struct("rank", "neighbour", "similarity", "readmit_30d"))).alias("near"))


def _cohort(probes: DataFrame, near: DataFrame, k: int) -> DataFrame:
    """Per probe (encounter_id, parts) the first k of its text's nearest that are not itself."""
    others = F.slice(F.filter("near", lambda n: n["neighbour"] != F.col("encounter_id")), 1, k)
    found = probes.join(near, "parts").select("encounter_id", others.alias("_n")).where(F.size("_n") > 0)

    def mean(field: str) -> Column:
        values = F.array_compact(F.col(f"_n.{field}"))
        return F.try_divide(F.aggregate(values, F.lit(0.0), lambda total, v: total + v), F.size(values))

    return found.select("encounter_id", F.col("_n.neighbour").alias("neighbours"), F.size("_n").alias("count"),
                        mean("readmit_30d").alias("outcome_rate"), F.array_min("_n.similarity").alias("min_similarity"),
                        mean("similarity").alias("mean_similarity"))


def similar_cohort(probes: DataFrame, index: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """Per probe: neighbour ids in rank order, their count, outcome rate and the last similarity."""
    asked = index_parts(index).join(probes.select("encounter_id").distinct(), "encounter_id", "left_semi")
    return _cohort(asked, nearest(asked.select("parts").distinct(), index, k + 1), k).drop("mean_similarity")


def similar_cohort_all(index: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The same search for every indexed encounter at once; linear in the index, and exact."""
    return _cohort(index_parts(index), nearest(None, index, k + 1), k).drop("min_similarity")


_CURRENT_GOLD = f"""cg AS (SELECT encounter_id, time_in_hospital,
  (COALESCE(number_outpatient, 0) + COALESCE(number_emergency, 0) + COALESCE(number_inpatient, 0))::BIGINT AS total_visits,
  {ACTIVE_PER_ROW_SQL}::BIGINT AS active_med_count, gender, age, number_inpatient,
  COALESCE(readmitted = '<30', false)::INT AS readmit_30d FROM current_enc)"""
_INDEX = """idx AS (SELECT encounter_id, concat_ws(' | ', 'los=' || COALESCE(time_in_hospital::VARCHAR, ''),
  'visits=' || COALESCE(total_visits::VARCHAR, ''), 'meds=' || COALESCE(active_med_count::VARCHAR, ''),
  'gender=' || COALESCE(gender, ''), 'age=' || COALESCE(age, ''),
  'inpatient=' || COALESCE(number_inpatient::VARCHAR, '')) AS text, readmit_30d FROM cg),
ip AS (SELECT encounter_id, readmit_30d, string_split(text, ' | ') AS parts FROM idx)"""
_RANKED = """rk AS (SELECT * FROM (
  SELECT p.encounter_id, n.encounter_id AS neighbour, n.readmit_30d,
         list_sum(list_transform(range(1, 7), lambda i: (p.parts[i] = n.parts[i])::INT))::INT AS sim
  FROM pr JOIN ip p USING (encounter_id) JOIN ip n ON n.encounter_id <> p.encounter_id)
  QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY sim DESC, neighbour) <= 5)"""

ENCOUNTER_VECTOR_INDEX_SQL = with_base(f", {_CURRENT_GOLD}, {_INDEX} SELECT * FROM idx")

SIMILAR_COHORT_SQL = with_base(f""", {_CURRENT_GOLD}, {_INDEX},
pr AS (SELECT DISTINCT c.encounter_id FROM score_requests r
       JOIN current_enc c ON c.encounter_id::VARCHAR = regexp_replace(r.encounter_ref, '^\\s+|\\s+$', '', 'g')),
{_RANKED}
SELECT encounter_id, list(neighbour ORDER BY sim DESC, neighbour) AS neighbours, COUNT(*)::INT AS count,
       AVG(readmit_30d)::DOUBLE AS outcome_rate, MIN(sim)::INT AS min_similarity
FROM rk GROUP BY encounter_id""")

SIMILAR_COHORT_APPROX_SQL = with_base(f""", {_CURRENT_GOLD}, {_INDEX},
pr AS (SELECT encounter_id FROM idx),
{_RANKED}
SELECT encounter_id, list(neighbour ORDER BY sim DESC, neighbour) AS neighbours, COUNT(*)::INT AS count,
       AVG(readmit_30d)::DOUBLE AS outcome_rate, AVG(sim)::DOUBLE AS mean_similarity
FROM rk GROUP BY encounter_id""")
