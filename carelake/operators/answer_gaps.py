"""Recurring chat questions that the assistant fails to answer well."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.columns import strip
from carelake.operators.text import distinct_turns


def question_form(question: Column) -> Column:
    """The question without what varies between askers: case, numbers and white space."""
    text = F.regexp_replace(F.lower(question), "[0-9]+", "#")
    return F.trim(F.regexp_replace(text, "[ \\t\\r\\n]+", " "))


def answer_gaps(turns: DataFrame, feedback: DataFrame, matches: DataFrame) -> DataFrame:
    """Questions with failed turns, those that fail most first; numbers of turns, sessions and failures.

    A turn fails without an answer, or when its latest rating is bad. ``covered`` counts turns for which
    ``matches`` (as `match_patterns` returns them) has a stored answer.
    """
    ratings = feedback.groupBy("turn_id").agg(F.max(F.struct("ts", "rating"))["rating"].alias("rating"))
    answered = matches.select("turn_id", (F.col("script_hits") + F.col("promoted_hits") > 0).alias("covered"))
    failed = F.coalesce(F.length(strip(F.col("answer"))) == 0, F.lit(True)) | F.coalesce(F.col("rating") == 0, F.lit(False))
    asked = distinct_turns(turns).join(ratings, "turn_id", "left").join(answered, "turn_id", "left")
    return asked.groupBy(question_form(F.col("question")).alias("question")).agg(
        F.count("*").alias("turns"), F.count_distinct("session_id").alias("sessions"), F.count_if(failed).alias("failed"),
        F.count_if("covered").alias("covered"), F.max("ts").alias("last_asked")).where("failed > 0").orderBy(F.desc("failed"), "question")
