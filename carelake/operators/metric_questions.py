"""Answer metric questions about the readmission mart from the words of the question.

A question asks for a measure (readmissions, their rate, the mean stay, or the number of patients) of
the encounters of some genders, races and age bands, and may ask for a breakdown by one of these. The
mart is aggregated once for every combination of the three. Each combination is labelled with the
requests that it answers, so questions find their figures by one equi-join on that label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = ("gender", "race", "age")
GENDER_WORDS = {"Male": ["male", "males", "man", "men"], "Female": ["female", "females", "woman", "women"]}
# How a breakdown names its dimension.
BREAKDOWN_WORDS = {"gender": "gender|sex", "race": "race|ethnicity", "age": "age"}
# Words that ask for a measure or add nothing. A question with any word besides these, its genders, races
# and age bands sets a condition that the answer can't apply, and is declined.
PLAIN_WORDS = """a an the of for in is are was were be been has have had do does did there that who with and or on to i me us we our s
    what which how much many number count total rate rates share percentage percent proportion average mean length stay stays los days
    readmission readmissions readmitted readmit came come back patient patients encounter encounters people hospital
    by per each across break down breakdown group groups band bands aged age ages years gender sex race ethnicity
    please show give tell list compare all overall""".split()
WITHIN_A_MONTH = r"\b(with)?in\s+(30|thirty)\s+days\b"
AGE_BAND = r"[\[(]?\b(\d{1,3})\s*(?:-|–|to)\s*(\d{1,3})\b[\])]?"


def display_gender(col: Column) -> Column:
    """Male, Female or Other (blank and null included)."""
    text = F.initcap(F.trim(col))
    return F.when(text.isin("Male", "Female"), text).otherwise("Other")


def _label(breakdown: Column, values: list[Column]) -> Column:
    """Text that names a request: the breakdown, and the value that each dimension must have."""
    return F.to_json(F.struct(F.coalesce(breakdown, F.lit("")).alias("by"), *[v.alias(d) for d, v in zip(DIMENSIONS, values, strict=True)]))


def read_questions(questions: DataFrame, mart: DataFrame) -> DataFrame:
    """Rows (turn_id, question, kind, by, gender, race, age), one for each combination of values asked for.

    Values are matched as whole words: a race by words in a row that spell it, an age band by its two
    bounds. `kind` is declined if no single measure is asked for, or if a word or number is left over.
    """
    asked = questions.select("turn_id", "question").where("question is not null").distinct()
    lower = F.lower("question")
    rest = F.regexp_replace(F.regexp_replace(lower, WITHIN_A_MONTH, " "), AGE_BAND, " ")
    asked = asked.withColumn("words", F.regexp_extract_all(rest, F.lit(r"([\p{L}\p{N}]+)"), F.lit(1)))

    names = mart.select(F.trim("race").alias("race")).distinct().select("race", F.regexp_replace(F.lower("race"), r"[^\p{L}\p{N}]", "").alias("spelling"))
    parts = F.size(F.regexp_extract_all("race", F.lit(r"(\p{Lu}*\p{Ll}+|\p{Lu}+|\p{N}+)"), F.lit(1)))
    longest = F.broadcast(names.agg(F.coalesce(F.max(parts), F.lit(1)).alias("longest")))  # as many words as the longest name has
    runs = F.flatten(F.transform(F.sequence(F.lit(1), F.size("words")), lambda at: F.transform(
        F.sequence(F.lit(1), F.col("longest")), lambda n: F.slice("words", at, n))))
    spelled = asked.where(F.size("words") > 0).crossJoin(longest).select("turn_id", "question", F.explode(F.array_distinct(runs)).alias("run"))
    races = spelled.withColumn("spelling", F.array_join("run", "")).join(names.where("spelling <> ''"), "spelling").groupBy("turn_id", "question").agg(
        F.collect_set("race").alias("races"), F.flatten(F.collect_list("run")).alias("race_words"))

    genders = F.filter(F.array(*[F.when(F.arrays_overlap("words", F.array(*map(F.lit, w))), F.lit(g)) for g, w in GENDER_WORDS.items()]), lambda g: g.isNotNull())
    low, high = (F.transform(F.regexp_extract_all(lower, F.lit(AGE_BAND), F.lit(k)), lambda x: x.cast("int")) for k in (1, 2))
    ages = F.array_distinct(F.zip_with(low, high, lambda a, b: F.format_string("[%d-%d)", a, b)))
    whole_bands = F.forall(F.zip_with(low, high, lambda a, b: (a % 10 == 0) & (b == a + 10)), lambda fits: fits)
    by = F.coalesce(*[F.when(lower.rlike(rf"\b(by|per|each|across)\s+(the\s+)?({w})\b"), d) for d, w in BREAKDOWN_WORDS.items()])
    known = F.array(*map(F.lit, PLAIN_WORDS + [w for words in GENDER_WORDS.values() for w in words]))
    left_over = F.array_except(F.array_except("words", known), F.coalesce("race_words", F.array().cast("array<string>")))
    readmitted, stay = lower.rlike(r"readmi|\bc[ao]me back\b"), lower.rlike(r"\b(stay|stays|los)\b")
    kind = (F.when((F.size(left_over) > 0) | ~whole_bands | (stay & readmitted), "declined")
            .when(stay, "mean_stay")
            .when(readmitted & lower.rlike(r"how many|number|count"), "readmissions")
            .when(readmitted, "rate")
            .when(lower.rlike(r"(how many|number of|count|total)\b.*\b(patients?|encounters?|people)\b"), "totals")
            .otherwise("declined"))
    read = asked.join(races, ["turn_id", "question"], "left").withColumns({"kind": kind, "by": by, "genders": genders, "ages": ages})
    for dimension in DIMENSIONS:
        named = F.when((F.col("kind") != "declined") & (F.size(f"{dimension}s") > 0), F.col(f"{dimension}s"))
        read = read.withColumn(dimension, F.explode(F.coalesce(named, F.array(F.lit(None).cast("string")))))
    return read.select("turn_id", "question", "kind", "by", *DIMENSIONS)


def metric_cells(mart: DataFrame) -> DataFrame:
    """Figures of every combination of gender, race and age, each under the labels of what it answers."""
    rows = mart.select(display_gender(F.col("gender")).alias("gender"), F.coalesce(F.trim("race"), F.lit("")).alias("race"),
                       F.coalesce("age", F.lit("")).alias("age"), "readmit_30d", "time_in_hospital", "patient_nbr")
    cells = rows.cube(*DIMENSIONS).agg(
        F.sum(F.col("readmit_30d").cast("long")).alias("readmits"), F.count("*").alias("encounters"), F.count_distinct("patient_nbr").alias("patients"),
        F.avg("readmit_30d").alias("rate"), F.avg("time_in_hospital").alias("mean_stay"))
    values = [F.col(d) for d in DIMENSIONS]
    labels = [_label(F.lit(None).cast("string"), values)]
    for at, dimension in enumerate(DIMENSIONS):
        others = [F.lit(None).cast("string") if k == at else v for k, v in enumerate(values)]
        labels.append(F.when(values[at].isNotNull(), _label(F.lit(dimension), others)))
    return cells.withColumn("label", F.explode(F.filter(F.array(*labels), lambda x: x.isNotNull())))


def answer_metric_questions(questions: DataFrame, mart: DataFrame) -> DataFrame:
    """Figures and a sentence for each question; a breakdown, or several values, give one row each.

    Columns: turn_id, question, kind, gender, race, age, readmits, encounters, patients, rate,
    mean_stay, answer. Declined questions, and values without encounters, keep a row with null figures.
    A breakdown by a dimension whose values are also named is limited to these values.
    """
    read = read_questions(questions, mart)
    for dimension in DIMENSIONS:
        read = read.withColumn("by", F.when(F.col(dimension).isNull() | (F.col("by") != dimension), F.col("by")))
    read = read.withColumn("label", F.when(F.col("kind") != "declined", _label(F.col("by"), [F.col(d) for d in DIMENSIONS])))
    cells = metric_cells(mart).select("label", *[F.col(d).alias(f"cell_{d}") for d in DIMENSIONS], "readmits", "encounters", "patients", "rate", "mean_stay")
    found = read.join(cells, "label", "left").select(
        "turn_id", "question", "kind", *[F.coalesce(d, f"cell_{d}").alias(d) for d in DIMENSIONS], "readmits", "encounters", "patients", "rate", "mean_stay")
    return found.withColumn("answer", _sentence())


def _sentence() -> Column:
    group = F.concat_ws(", ", *[F.when(F.col(d) == "", f"no {d}").otherwise(F.col(d)) for d in DIMENSIONS])
    group = F.when(group == "", "All encounters").otherwise(group)
    figure = (F.when(F.col("kind") == "mean_stay", F.format_string("%.1f days in hospital on average", "mean_stay"))
              .when(F.col("kind") == "totals", F.format_string("%d patients", "patients"))
              .otherwise(F.format_string("%d readmitted within 30 days (%.1f%%)", F.col("readmits"), F.col("rate") * 100)))
    known = F.concat(group, F.lit(": "), figure, F.format_string(", of %d encounters", "encounters"))
    return F.when(F.col("kind") == "declined", F.lit(None).cast("string")).when(F.col("encounters").isNull(), F.concat(group, F.lit(": no encounters"))).otherwise(known)
