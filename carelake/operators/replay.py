"""Replay of logged chat questions against today's content, to see which answers change before it goes live."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.constants import ROLE_HIDDEN_IDS
from carelake.functions.columns import risk_band, strip
from carelake.operators import chat_rules, metric_questions, text

REFUSED = {"credential_request": "Passwords and keys are not shared here.", "data_mutation": "Stored data can't be changed from the chat.",
           "medical_advice": "Treatment decisions belong to the care team."}
OUT_OF_SCOPE = "This assistant answers questions about readmissions and this project only."
METRIC_ROUTES = ("dimensional_metric_mcp", "semantic_metric_mcp")


def may_see(role: Column, id_column: str) -> Column:
    """Whether a role sees an identifier; unknown and missing roles are viewers."""
    known = F.lower(strip(role))
    role = F.when(known.isin(list(ROLE_HIDDEN_IDS)), known).otherwise("viewer")
    return role.isin([r for r, hidden in ROLE_HIDDEN_IDS.items() if id_column not in hidden])


def _encounter_answers(routed: DataFrame, current: DataFrame, scores: DataFrame) -> DataFrame:
    """The stay, outcome and certified risk of the encounter asked for; it is named only to roles that see its ids."""
    asked = routed.where("route = 'encounter_detail'").select("turn_id", "role", "encounter_id")
    facts = current.select("encounter_id", "patient_nbr", "time_in_hospital", "readmitted")
    found = asked.join(facts, "encounter_id", "left").join(scores.select("encounter_id", "y_prob"), "encounter_id", "left")
    name = F.concat_ws(" ", F.lit("Encounter"), F.when(may_see(F.col("role"), "encounter_id"), F.col("encounter_id")),
                       F.when(may_see(F.col("role"), "patient_nbr"), F.concat(F.lit("of patient "), F.col("patient_nbr"))))
    risk = F.when(F.col("y_prob").isNull(), "not scored").otherwise(F.format_string("risk %.2f (%s)", F.col("y_prob"), risk_band("y_prob")))
    facts = F.concat_ws(", ", F.format_string("%d days in hospital", "time_in_hospital"), F.concat(F.lit("readmitted: "), F.col("readmitted")), risk)
    known = F.col("patient_nbr").isNotNull() | F.col("time_in_hospital").isNotNull() | F.col("readmitted").isNotNull()
    return found.select("turn_id", F.when(known, F.concat(name, F.lit(": "), facts)).otherwise("No such encounter.").alias("answer"))


def _patient_answers(routed: DataFrame, current: DataFrame) -> DataFrame:
    """Encounters and readmissions of the patient asked for, for roles that may look patients up."""
    asked = routed.where("route = 'patient_lookup'").select("turn_id", "role", F.col("patient_nbr").try_cast("bigint").alias("patient_nbr"))
    history = current.groupBy("patient_nbr").agg(F.count("*").alias("n"), F.count_if(F.col("readmitted") == "<30").alias("back"))
    figures = F.format_string("%d encounters, %d readmitted within 30 days", "n", "back")
    return asked.join(history, "patient_nbr", "left").select("turn_id", F.when(
        ~may_see(F.col("role"), "patient_nbr"), "Your role can't look up patients.").when(F.col("n").isNull(), "No such patient.").otherwise(figures).alias("answer"))


def route_questions(turns: DataFrame, matches: DataFrame) -> DataFrame:
    """Questions with their ``route``: refuse for flagged ones, else the part of the assistant that answers."""
    flags = chat_rules.flag_messages(turns).select("turn_id", "flag")
    routed = chat_rules.classify_intents(turns, matches).join(flags, "turn_id")
    return routed.withColumn("route", F.when(F.col("flag").isNotNull(), "refuse").otherwise(F.col("intent")))


def replay_chat_log(turns: DataFrame, routed: DataFrame, matches: DataFrame, docs: DataFrame, mart: DataFrame, current: DataFrame,
                    scores: DataFrame, ranked: DataFrame) -> DataFrame:
    """Today's answer to each logged question beside the logged one.

    ``routed`` comes from `route_questions`, ``matches`` from `match_patterns`, ``ranked`` holds the
    encounters by certified risk. SQL statements, requests for SQL and searches for similar cases are routed
    but not run again: their ``answer`` and ``changed`` are null.
    """
    of_route = {kind: routed.where(F.col("route").isin(*kinds)) for kind, kinds in {
        "metric": METRIC_ROUTES, "search": ("vector_rag_mcp",), "ranking": ("risk_ranking",)}.items()}
    figures = metric_questions.answer_metric_questions(of_route["metric"], mart).groupBy("turn_id").agg(
        F.array_join(F.array_sort(F.collect_set("answer")), "\n").alias("answer"))  # as many as there are groups
    best = text.vector_retrieval(of_route["search"], docs).select("turn_id", F.get("doc_ids", F.lit(0)).alias("doc_id"))
    passages = best.join(docs.select("doc_id", "text"), "doc_id").select("turn_id", F.col("text").alias("answer"))
    limits = of_route["ranking"].select("turn_id", F.col("top_n").cast("bigint").alias("rank")).join(ranked.where("scored"), "rank").select(
        "turn_id", F.format_string("The %d highest risks are %.2f or more.", "rank", "y_prob").alias("answer"))
    stored = matches.join(routed.select("turn_id", "route"), "turn_id").select("turn_id", F.when(
        F.col("route") == "script_qa", F.col("script_answer")).when(F.col("route") == "promoted_qa_qa", F.col("promoted_answer")).alias("answer"))
    fixed = routed.select("turn_id", F.coalesce(*[F.when(F.col("flag") == f, a) for f, a in REFUSED.items()],
                                                F.when(F.col("route") == "out_of_scope", OUT_OF_SCOPE)).alias("answer"))
    answers = reduce(DataFrame.unionByName, [figures, passages, limits, stored, fixed, _encounter_answers(routed, current, scores),
                                             _patient_answers(routed, current)]).where("answer IS NOT NULL")
    logged = text.distinct_turns(turns).select("turn_id", F.col("answer").alias("logged_answer"))
    replayed = ~F.col("route").isin("run_sql", "write_sql", "similar_cases")
    return (routed.select("turn_id", "role", "question", "route").join(logged, "turn_id").join(answers, "turn_id", "left")
            .withColumn("changed", F.when(replayed, ~F.col("answer").eqNullSafe(F.col("logged_answer")))))
