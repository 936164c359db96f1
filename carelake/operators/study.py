"""Study cohorts: who is eligible for readmission reports, and which diagnoses and drugs occur together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.constants import ACTIVE_DRUG_STATUSES, DRUG_COLUMNS
from carelake.functions.columns import parse_decimal, readmit_30d, strip, visit_band

DIAGNOSES = ["diag_1", "diag_2", "diag_3"]
# Disease groups by ICD-9 code: from the first number to below the second.
DISEASE_GROUPS = {"Diabetes": (250, 251), "Circulatory": (390, 460), "Respiratory": (460, 520), "Digestive": (520, 580)}
ENDED_CARE = "deceased|expired|hospice"
LEAST_SHARE = 0.01


def disease_group(diagnosis: str) -> Column:
    """Main disease group of a diagnosis code; codes outside them are Other, null stays null."""
    code = parse_decimal(diagnosis)
    found = F.coalesce(*[F.when((code >= low) & (code < high), name) for name, (low, high) in DISEASE_GROUPS.items()], F.lit("Other"))
    return F.when(F.col(diagnosis).isNotNull(), found)


def split_eligible(current: DataFrame, code_lookup: DataFrame, keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """(cohort, left_out): current encounters, and how many deaths and hospice discharges each code leaves out.

    A code is excluded when any of its descriptions names a death or hospice; the codes are a short list.
    ``keep`` names further columns of the encounters that the cohort carries.
    """
    ended = code_lookup.where((F.col("code_type") == "discharge_disposition_id") & F.lower("description").rlike(ENDED_CARE))
    codes = F.broadcast(ended.select(F.col("code").alias("discharge_disposition_id")).distinct())
    cohort = current.join(codes, "discharge_disposition_id", "left_anti")
    groups = F.array_sort(F.array_distinct(F.array_compact(F.array(*map(disease_group, DIAGNOSES)))))
    left_out = current.join(codes, "discharge_disposition_id").groupBy("discharge_disposition_id").agg(F.count("*").alias("encounters"))
    return cohort.select("encounter_id", "patient_nbr", disease_group("diag_1").alias("primary_group"), groups.alias("disease_groups"),
                         readmit_30d().cast("int").alias("readmit_30d"), *keep), left_out


VISIT_COUNTS = ("number_outpatient", "number_emergency", "number_inpatient")
COMPARABLE = ["age", "primary_group", "visits"]


def _with_comparable(current: DataFrame, code_lookup: DataFrame, keep: list[str]) -> DataFrame:
    """The cohort with what comparable encounters agree in: age band, main disease group and visit band."""
    cohort, _ = split_eligible(current, code_lookup, ("age", *VISIT_COUNTS, *keep))
    visits = sum(F.coalesce(F.col(c), F.lit(0)) for c in VISIT_COUNTS)
    return cohort.select(strip("age").alias("age"), "primary_group", visit_band(visits).alias("visits"), "readmit_30d", *keep)


def excess_readmissions(current: DataFrame, code_lookup: DataFrame) -> DataFrame:
    """Observed 30-day readmissions per specialty against those its mix of patients leads to expect.

    An encounter is expected to be readmitted as often as all comparable ones. The encounters are first
    counted by specialty and kind of patient, which leaves few rows, so neither is a hot key.
    """
    specialty = F.lower(strip("medical_specialty"))
    counts = _with_comparable(current, code_lookup, ["medical_specialty"]).groupBy(
        F.when(specialty != "", specialty).alias("specialty"), *COMPARABLE).agg(F.count("*").alias("n"), F.sum("readmit_30d").alias("readmitted"))
    comparable = Window.partitionBy(*COMPARABLE)
    rate = F.sum("readmitted").over(comparable) / F.sum("n").over(comparable)
    return (counts.withColumn("expected", F.col("n") * rate).groupBy("specialty")
            .agg(F.sum("n").alias("encounters"), F.sum("readmitted").alias("observed"), F.sum("expected").alias("expected"))
            .withColumn("excess_ratio", F.try_divide(F.col("observed").cast("double"), "expected")))


def dose_change_effects(current: DataFrame, code_lookup: DataFrame) -> DataFrame:
    """Readmissions after a raised or lowered dose against those at a steady one, among comparable encounters.

    Groups of comparable encounters weigh by how much they tell: a*s/(a+s) for a adjusted and s steady ones.
    Every drug has a row for each adjustment, also without any encounter.
    """
    doses = F.filter(F.array(*[F.struct(F.lit(d).alias("drug"), F.col(d).alias("dose")) for d in DRUG_COLUMNS]),
                     lambda x: x["dose"].isin("Up", "Down", "Steady"))
    rows = _with_comparable(current, code_lookup, DRUG_COLUMNS).select(*COMPARABLE, "readmit_30d", F.explode(doses).alias("d"))

    def side(dose: str) -> list[Column]:
        given = F.col("d.dose") == dose
        return [F.count_if(given).alias(f"n_{dose}"), F.avg(F.when(given, F.col("readmit_30d"))).alias(f"rate_{dose}")]

    counts = rows.groupBy("d.drug", *COMPARABLE).agg(*side("Up"), *side("Down"), *side("Steady"))
    pairs = counts.select("drug", F.col("n_Steady").alias("s"), F.explode(F.array(*[F.struct(
        F.lit(dose).alias("adjustment"), F.col(f"n_{dose}").alias("a"), (F.col(f"rate_{dose}") - F.col("rate_Steady")).alias("gap"))
        for dose in ("Up", "Down")])).alias("x")).select("drug", "s", "x.*")
    weight = F.when(F.col("gap").isNotNull(), F.col("a") * F.col("s") / (F.col("a") + F.col("s")))
    found = pairs.groupBy("drug", "adjustment").agg(
        F.sum("a").alias("adjusted"), F.sum("s").alias("steady"), F.sum(F.when(F.col("gap").isNotNull(), F.col("a"))).alias("compared"),
        F.try_divide(F.sum(weight * F.col("gap")), F.sum(weight)).alias("difference"))
    every = current.sparkSession.createDataFrame([(d, a) for d in DRUG_COLUMNS for a in ("Up", "Down")], "drug string, adjustment string")
    return every.join(found, ["drug", "adjustment"], "left").na.fill(0, ["adjusted", "steady", "compared"])


def care_patterns(current: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """Sets of two or more diagnoses and active drugs that at least ``least_share`` of the encounters have.

    Frequent itemset mining finds the sets. Their encounters are then counted by a join on each set's
    first item, which also gives the readmissions.
    """
    diagnoses = [F.concat(F.lit("diag:"), strip(F.col(d))) for d in DIAGNOSES]
    drugs = [F.when(F.col(d).isin(ACTIVE_DRUG_STATUSES), f"drug:{d}") for d in DRUG_COLUMNS]
    baskets = current.select("encounter_id", F.array_distinct(F.array_compact(F.array(*diagnoses, *drugs))).alias("items"),
                             readmit_30d().cast("int").alias("readmitted"))
    total, readmitted = baskets.agg(F.count("*"), F.sum("readmitted")).first()
    if not total:
        return baskets.sparkSession.createDataFrame([], PATTERNS)
    least = least_share * total - 1e-9  # a share just met must not fail by rounding
    sets = FPGrowth(itemsCol="items", minSupport=max(least / total, 0.0)).fit(baskets).freqItemsets
    sets = sets.where((F.size("items") > 1) & (F.col("freq") >= least)).select(F.array_sort("items").alias("pattern"))
    found = baskets.select("items", "readmitted", F.explode("items").alias("first")).join(
        sets.withColumn("first", F.col("pattern")[0]), "first").where(F.size(F.array_except("pattern", "items")) == 0)
    rate = F.avg("readmitted")
    return found.groupBy("pattern").agg(F.count("*").alias("encounters"), rate.alias("rate")).select(
        F.array_join("pattern", " + ").alias("pattern"), F.size("pattern").alias("size"), "encounters", (F.col("encounters") / total).alias("share"),
        F.col("rate").alias("readmission_rate_30d"), (F.col("rate") / F.lit(readmitted / total if readmitted else None)).alias("lift"))


PATTERNS = "pattern string, size int, encounters bigint, share double, readmission_rate_30d double, lift double"
