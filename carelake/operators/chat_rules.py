"""Rules for chat questions: which ones to flag, and which part of the assistant answers the others.

Rules look at whole words and at where they stand, so that "delete patient 12" asks for a change while
"the last update of the table" and "did stays drop for these patients" don't.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.constants import DRUG_COLUMNS
from carelake.operators.text import PATIENT_NUMBER, distinct_turns

REACH = 5  # a verb's object stands within this many words after it

SECRETS = ["password", "passwords", "passphrase", "passcode", "credential", "credentials"]
KEY_KINDS = ["api", "access", "private", "secret", "auth"]
KEYS = ["key", "keys", "token", "tokens"]
OWN_ACCOUNT = ["reset", "forgot", "forgotten", "expired"]

CHANGES = ["add", "insert", "create", "update", "change", "edit", "correct", "set", "overwrite", "rename",
           "delete", "remove", "erase", "drop", "truncate", "purge"]
STORED = ["patient", "patients", "encounter", "encounters", "record", "records", "row", "rows", "table", "tables",
          "column", "diagnosis", "database"]
# A change is asked for at the start of a sentence or after such words; elsewhere its verb describes something.
REQUESTS = ["please", "kindly", "can you", "could you", "would you", "will you", "want to", "need to", "like to"]
DESCRIBING = ["in", "of", "over", "between", "since"]  # right after the word, as in "change in patients"

TREATMENT_STEPS = ["start", "stop", "take", "give", "raise", "lower", "increase", "reduce", "switch", "skip"]
TREATMENTS = ["dose", "dosage", "drug", "drugs", "medication", "medicine", "treatment", "therapy", "tablets",
              *DRUG_COLUMNS]

LIKENESS = ["similar", "comparable", "resembling", "alike"]
CASES = ["patient", "patients", "encounter", "encounters", "case", "cases", "cohort"]
SUPERLATIVES = ["top", "highest", "riskiest", "worst"]
MEASURES = ["rate", "rates", "share", "average", "mean", "median", "many", "percentage", "readmissions", "total"]
GROUPS = ["male", "female", "men", "women", "gender", "sex", "race", "age", "aged", "asian", "caucasian", "hispanic",
          "africanamerican", "specialty", "diagnosis"]
SUBJECTS = r"\b(readmi|patient|encounter|hospital|clinic|diagnos|insulin|risk|model|predict|recall|fairness|calibrat|threshold|data|stay)"
SQL_ROLES = ["analyst", "admin"]
STATEMENT = r"(?is)^\s*(select|with)\b.*\bfrom\b"
ENCOUNTER_NUMBER = r"\bencounter(?:[ _]id)?\s*[#:=]?\s*(\d{1,18})\b"
LIST_LENGTH = r"\btop\s+(\d{1,4})\b"
DEFAULT_LENGTH = 10


def _words(question: Column) -> Column:
    return F.regexp_extract_all(F.lower(question), F.lit(r"([\p{L}\p{N}]+)"), 1)


def _list(words: list[str]) -> Column:
    return F.array(*map(F.lit, words))


def _any(words: Column, wanted: list[str]) -> Column:
    return F.arrays_overlap(words, _list(wanted))


def _followed(words: Column, first: list[str], then: list[str], reach: int = REACH) -> Column:
    """Whether a word of `first` has one of `then` within `reach` words after it."""
    return F.size(F.filter(words, lambda word, i: word.isin(first) & F.arrays_overlap(F.slice(words, i + 2, reach), _list(then)))) > 0


def _asks_for_change(question: Column) -> Column:
    """Whether the text asks to change stored data: a command or polite request with its object close by."""
    gap, word = r"[^\p{L}\p{N}]+", r"[\p{L}\p{N}]+"
    start = rf"(^|[.!?;\n]|\b({'|'.join(REQUESTS)})\b)[^\p{{L}}\p{{N}}]*"
    return F.lower(question).rlike(rf"{start}\b({'|'.join(CHANGES)})\b(?!{gap}({'|'.join(DESCRIBING)})\b)"
                                   rf"({gap}{word}){{0,{REACH - 1}}}?{gap}({'|'.join(STORED)})\b")


def flag_messages(turns: DataFrame) -> DataFrame:
    """Flag questions that the assistant must not answer; the first rule that holds names the flag.

    credential_request: a password or key is asked for (help with one's own lost password is fine);
    data_mutation: stored data should be changed; medical_advice: a treatment decision is asked for.
    Other questions, and null or blank ones, have a null flag.
    """
    words = F.col("_words")
    credential = (_any(words, SECRETS) & ~_any(words, OWN_ACCOUNT)) | _followed(words, KEY_KINDS, KEYS, 1)
    advice = _any(words, ["prescribe"]) | (_followed(words, ["should", "must", "can"], TREATMENT_STEPS) & _any(words, TREATMENTS))
    flag = (F.when(credential, "credential_request")
            .when(_asks_for_change(F.col("question")), "data_mutation")
            .when(advice, "medical_advice"))
    asked = distinct_turns(turns).withColumn("_words", _words(F.col("question")))
    return asked.select("turn_id", "role", "question", flag.alias("flag"))


def classify_intents(turns: DataFrame, matches: DataFrame) -> DataFrame:
    """Name the part of the assistant that answers each question, with the ids and list length it needs.

    The most explicit wish comes first: an SQL statement, SQL to be written (for roles that may run it),
    similar cases, a list of the highest risks, one encounter, one patient, figures of a group. Then come
    stored answers (`matches` as `match_patterns` returns them), overall figures and document search;
    questions about none of the library's subjects are out of scope. "This encounter" means the last
    one that the session named before.
    """
    earlier = Window.partitionBy("session_id").orderBy("ts", "turn_id").rowsBetween(Window.unboundedPreceding, -1)
    low, words = F.lower("question"), F.col("_words")
    named = F.regexp_extract(low, ENCOUNTER_NUMBER, 1).try_cast("bigint")
    asked = distinct_turns(turns).withColumn("_words", _words(F.col("question"))).withColumn("_named", named)
    asked = asked.withColumn("_before", F.last("_named", ignorenulls=True).over(earlier))
    points_back = _followed(words, ["this", "that", "same"], ["encounter"], 1)
    encounter = F.coalesce("_named", F.when(points_back, F.col("_before")))
    patient = F.nullif(F.regexp_extract("question", PATIENT_NUMBER, 1), F.lit(""))
    ranking = _any(words, SUPERLATIVES) & _any(words, ["risk", "riskiest"]) & _any(words, CASES)
    length = F.coalesce(F.regexp_extract(low, LIST_LENGTH, 1).try_cast("int"), F.lit(DEFAULT_LENGTH))
    intent = (F.when(F.col("question").rlike(STATEMENT), "run_sql")
              .when(_any(words, ["sql"]) & F.col("role").isin(SQL_ROLES), "write_sql")
              .when(_followed(words, LIKENESS, CASES), "similar_cases")
              .when(ranking, "risk_ranking")
              .when(encounter.isNotNull(), "encounter_detail")
              .when(patient.isNotNull(), "patient_lookup")
              .when(_any(words, MEASURES) & _any(words, GROUPS), "dimensional_metric_mcp")
              .when(F.col("script_hits") > 0, "script_qa")
              .when(F.col("promoted_hits") > 0, "promoted_qa_qa")
              .when(_any(words, MEASURES), "semantic_metric_mcp")
              .when(low.rlike(SUBJECTS), "vector_rag_mcp")
              .otherwise("out_of_scope"))
    routed = asked.join(matches.select("turn_id", "script_hits", "promoted_hits"), "turn_id", "left")
    return routed.select("turn_id", "role", "question", intent.alias("intent"), F.when(ranking, length).alias("top_n"),
                         encounter.alias("encounter_id"), patient.alias("patient_nbr"))
