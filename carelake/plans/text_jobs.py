"""Runnable chat and knowledge jobs over the landed chat, feedback, answer and document tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.operators import answer_gaps as gaps
from carelake.operators import chat_rules, replay, scores, text
from carelake.plans.lineage import Lineage


def flag_messages(spark: SparkSession, root: str) -> DataFrame:
    return chat_rules.flag_messages(Lineage(spark, root).table("chat_turns"))


def match_patterns(spark: SparkSession, root: str) -> DataFrame:
    w = Lineage(spark, root)
    return text.match_patterns(w.table("chat_turns"), w.table("answer_entries"))


def classify_intents(spark: SparkSession, root: str) -> DataFrame:
    w = Lineage(spark, root)
    turns = w.table("chat_turns")
    return chat_rules.classify_intents(turns, text.match_patterns(turns, w.table("answer_entries")))


def upsert_documents(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Merge the landed document versions into the lake's current documents."""
    w = Lineage(spark, root, lake)
    return w.store.merge("documents", text.upsert_documents(w.table("knowledge_docs")), text.newest_documents)


def keyword_retrieval(spark: SparkSession, root: str) -> DataFrame:
    w = Lineage(spark, root)
    return text.keyword_retrieval(w.table("chat_turns"), text.upsert_documents(w.table("knowledge_docs")))


def vector_retrieval(spark: SparkSession, root: str) -> DataFrame:
    w = Lineage(spark, root)
    return text.vector_retrieval(w.table("chat_turns"), text.upsert_documents(w.table("knowledge_docs")))


def answer_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Recurring questions that the assistant fails to answer well, for curators."""
    w = Lineage(spark, root)
    turns = w.table("chat_turns")
    return gaps.answer_gaps(turns, w.table("chat_feedback"), text.match_patterns(turns, w.table("answer_entries")))


def feedback_stats(spark: SparkSession, root: str) -> DataFrame:
    return text.feedback_stats(Lineage(spark, root).table("chat_feedback"))


def promote_feedback(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Append well-rated answers to the lake's promoted pack and return those of this run.

    The pack is the record of what was promoted: a rating counts as promoted once an entry names its
    turn. So one step appends the entries and marks the ratings, and a rerun promotes nothing twice.
    """
    w = Lineage(spark, root, lake)
    feedback, entries = w.table("chat_feedback"), w.table("answer_entries")
    known = w.store.read("promoted_answers") if w.store.versions("promoted_answers") else None
    new = w.reuse(text.promote_feedback(*((feedback, entries) if known is None else text.with_promoted(feedback, entries, known))), "promoted")
    w.store.merge("promoted_answers", new, lambda rows: rows)
    return new


def answer_metric_questions(spark: SparkSession, root: str) -> DataFrame:
    """Figures answering the assistant's metric questions, from the readmission mart."""
    from carelake.operators import metric_questions
    w = Lineage(spark, root)
    return metric_questions.answer_metric_questions(w.table("chat_turns"), w.mart)


def replay_chat_log(spark: SparkSession, root: str) -> DataFrame:
    """Every logged question answered again from the current answer packs, documents, mart and scores."""
    w = Lineage(spark, root)
    turns = w.table("chat_turns")
    matches = w.reuse(text.match_patterns(turns, w.table("answer_entries")), "pattern_matches")
    routed = w.reuse(replay.route_questions(turns, matches), "routed_questions")
    current = w.reuse(w.current, "current_encounters")
    ranked = scores.rank_by_certified_risk(current, w.current_scores)
    return replay.replay_chat_log(turns, routed, matches, text.upsert_documents(w.table("knowledge_docs")), w.reuse(w.mart, "mart"),
                                  current, w.champion_scores, ranked)
