"""The lazily built lineage of derived tables, from the landed tables to the marts.

Every property is a DataFrame plan; nothing runs until a job asks for rows. Building all
queries from one lineage keeps the definitions of silver, the star schema and the marts in
one place.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from carelake.operators import conform, warehouse
from carelake.session import apply_runtime_conf, new_run_id, shared_dir
from carelake.sources.store import Store
from carelake.sources.tables import read_table, table_path


class Lineage:
    """Derived tables of one set of landed tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str, lake: str | None = None):
        self.spark = apply_runtime_conf(spark)
        self._lake = lake
        self.root = root.rstrip("/")
        self._run_dir: str | None = None

    def reuse(self, df: DataFrame, name: str) -> DataFrame:
        """Write a table that several later steps read to the shared folder and read it back.

        The score chain reads current scores and thresholds many times; as one plan, each read
        would repeat the whole upstream lineage, so planning time and recomputation grow with
        every step. A written Parquet table cuts the lineage, survives lost executors, and its
        reread still gets column pruning and filter pushdown. Tables live under a folder of
        their own per lineage inside ``spark.checkpoint.dir``.
        """
        if self._run_dir is None:
            self._run_dir = f"{shared_dir(self.spark)}/lineage-{new_run_id('tables')}"
        path = f"{self._run_dir}/{name}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    @cached_property
    def store(self) -> Store:
        """Tables that jobs publish: in the given lake folder, else in a new one in the shared folder."""
        return Store(self.spark, self._lake or f"{shared_dir(self.spark)}/lake-{new_run_id('tables')}")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    # Encounters: bronze -> silver -> current, star schema and mart.
    @cached_property
    def bronze(self) -> DataFrame:
        return conform.ingest_raw_encounters(self.spark, [table_path(self.root, "encounters")])

    @cached_property
    def silver(self) -> DataFrame:
        return conform.conform_silver(self.bronze)

    @cached_property
    def current(self) -> DataFrame:
        return conform.upsert_encounters(self.silver)

    @cached_property
    def current_outcomes(self) -> DataFrame:
        return conform.current_outcomes(self.silver)

    @cached_property
    def dim_patient(self) -> DataFrame:
        return warehouse.dim_patient(self.silver)

    @cached_property
    def fact_admission(self) -> DataFrame:
        return warehouse.fact_admission(self.silver)

    @cached_property
    def fact_medication(self) -> DataFrame:
        return warehouse.fact_medication(self.silver)

    @cached_property
    def fact_lab(self) -> DataFrame:
        return warehouse.fact_lab(self.silver)

    @cached_property
    def enriched(self) -> DataFrame:
        return warehouse.enrich_admissions(self.fact_admission)

    @cached_property
    def med_counts(self) -> DataFrame:
        return warehouse.active_medication_counts(self.fact_medication)

    @cached_property
    def mart(self) -> DataFrame:
        return warehouse.mart_readmission(self.enriched, self.dim_patient, self.med_counts)

    def warehouse_tables(self) -> dict[str, DataFrame]:
        return {
            "dim_patient": self.dim_patient,
            "fact_admission": self.fact_admission,
            "fact_medication": self.fact_medication,
            "fact_lab": self.fact_lab,
        }

    # Scores: stored scores -> current scores -> thresholds, ensembles, champion mart.
    @cached_property
    def current_scores(self) -> DataFrame:
        from carelake.operators import scores
        return self.reuse(scores.current_scores(self.table("risk_scores"), self.current_outcomes), "current_scores")

    @cached_property
    def labelled(self) -> DataFrame:
        from carelake.operators import scores
        return scores.labelled_scores(self.current_scores)

    @cached_property
    def thresholds(self) -> DataFrame:
        from carelake.operators import evaluation
        return self.reuse(evaluation.recall_first_threshold(self.labelled.where("split = 'validation'")),
                          "thresholds")

    @cached_property
    def soft_vote(self) -> DataFrame:
        from carelake.operators import evaluation
        return evaluation.soft_vote_ensemble(self.current_scores, self.thresholds)

    @cached_property
    def top3(self) -> DataFrame:
        from carelake.operators import evaluation
        return evaluation.top3_ensemble(self.current_scores, self.thresholds)

    @cached_property
    def scorecard(self) -> DataFrame:
        from carelake.operators import evaluation
        counts, th = evaluation.scorecard_inputs(self.labelled, self.thresholds, self.soft_vote, self.top3)
        return self.reuse(evaluation.scorecard_from_counts(self.reuse(counts, "score_counts"), self.reuse(th, "model_thresholds")),
                          "scorecard")

    @cached_property
    def champion_choice(self) -> DataFrame:
        from carelake.operators import evaluation
        return evaluation.select_champion(self.scorecard)

    @cached_property
    def gold(self) -> DataFrame:
        from carelake.models import features
        return features.gold_features(self.silver)

    @cached_property
    def current_gold(self) -> DataFrame:
        from carelake.models import features
        return features.gold_features(self.current)

    @cached_property
    def driver_strengths(self) -> dict[str, float]:
        from carelake.operators import scores
        return scores.driver_strengths(self.current_scores, self.current_gold)

    @cached_property
    def top_factors(self) -> list[str]:
        """The champion's five most influential features."""
        return list(self.driver_strengths)[:5]

    @cached_property
    def clinical_risk_mart(self) -> DataFrame:
        from carelake.operators import scores
        return scores.clinical_risk_mart(self.labelled, self.thresholds, self.current, self.top_factors)

    @cached_property
    def champion_scores(self) -> DataFrame:
        """Current non-null champion 30-day scores, all splits."""
        from carelake.operators import scores
        return scores.model_scores(self.current_scores)
