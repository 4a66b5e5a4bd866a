"""Pattern refinement: measure how far each draft of a text pattern gets, stage by stage.

The money and running-time grammars were found by widening draft patterns
until few values were left unmatched.  This job replays that loop over the
whole table: for each field and stage it counts the non-null texts, those
any of the stage's patterns matches and those none matches, lists every
unmatched text in ``ord`` order for review, and marks the first stage whose
coverage reaches the target as the one to keep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelsmith.functions import patterns as P
from reelsmith.functions import text as TX
from reelsmith.functions import variants as V
from reelsmith.plans import films

# Draft patterns per field, from the first attempt to the accepted grammar.
GROUPED_DOLLARS = r"\$\s?\d+(?:,\d{3})+"
MONEY_STAGES = [
    ("full amounts", [GROUPED_DOLLARS]),
    ("and millions", [GROUPED_DOLLARS, r"\$\s?[\d.]+\s?million"]),
    ("and billions", [GROUPED_DOLLARS, r"\$\s?[\d.]+\s?(?:million|billion)"]),
    ("accepted", [P.MONEY_SCALED, P.MONEY_GROUPED]),
]
RUNNING_TIME_STAGES = [
    ("minutes spelt out", [r"\d+ minutes"]),
    ("and shortened", [r"\d+\s?min"]),
    ("accepted", [P.DURATION_HOURS + "|" + P.DURATION_MINUTES]),
]
FIELD_STAGES = {"box_office": MONEY_STAGES, "budget": MONEY_STAGES, "running_time": RUNNING_TIME_STAGES}
IGNORE_CASE = {"box_office": True, "budget": True, "running_time": False}


def field_texts(raw_wiki: DataFrame) -> DataFrame:
    """``(ord, field, text)`` for the de-duplicated film records' box office, budget and running time.

    Money texts are range-collapsed (and, for budget, citation-stripped) as
    the accepted parser sees them; running times are the canonical texts.
    """
    dedup = films.deduplicated_film_records(raw_wiki)
    m = F.col("rec")
    box = TX.collapse_money_ranges(V.join_text_list(m["Box office"]))
    budget = TX.strip_citations(TX.collapse_money_ranges(V.join_text_list(m["Budget"])))
    run = films.joined_text(films.canonical_value(m, "Running time"))
    entries = F.array(
        F.struct(F.lit("box_office").alias("field"), box.alias("text")),
        F.struct(F.lit("budget").alias("field"), budget.alias("text")),
        F.struct(F.lit("running_time").alias("field"), run.alias("text")),
    )
    return dedup.select("ord", F.explode(entries).alias("e")).select("ord", "e.field", "e.text").filter(
        F.col("text").isNotNull()
    )


def refinement_report(raw_wiki: DataFrame, target: float = 0.95, examples: int = 5) -> DataFrame:
    """One row per field and stage: patterns, values, matched, unmatched, coverage, examples, kept.

    Each is followed by one row per unmatched text, which has ``field``, ``stage``,
    ``label``, ``ord`` and ``text`` only; in the stage's own row, ``ord`` and ``text``
    are null and the first few unmatched texts are a preview.

    Counting is one aggregate; the examples are a per-(field, stage) top-k
    that Spark limits before the shuffle, so no group is ever gathered whole.
    """
    texts = field_texts(raw_wiki)
    t = F.col("text")
    stage_rows = []
    for field, stages in FIELD_STAGES.items():
        for i, (label, pats) in enumerate(stages):
            hit = F.lit(False)
            for p in pats:
                hit = hit | t.rlike(P.py(p, IGNORE_CASE[field]))
            stage_rows.append(
                F.when(F.col("field") == field, F.struct(
                    F.lit(i + 1).alias("stage"), F.lit(label).alias("label"),
                    F.array(*[F.lit(p) for p in pats]).alias("patterns"), hit.alias("hit"),
                ))
            )
    per = texts.select("ord", "field", "text", F.explode(F.filter(F.array(*stage_rows), lambda s: s.isNotNull())).alias("s"))
    per = per.select("ord", "field", "text", "s.*")
    counts = per.groupBy("field", "stage", "label", "patterns").agg(
        F.count(F.lit(1)).alias("values"), F.count_if("hit").cast("bigint").alias("matched"),
    )
    w = Window.partitionBy("field", "stage").orderBy("ord")
    shown = (
        per.filter(~F.col("hit")).withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= examples)
        .groupBy("field", "stage").agg(F.array_sort(F.collect_list(F.struct("ord", "text"))).alias("_ex"))
        .select("field", "stage", F.transform("_ex", lambda x: x["text"]).alias("unmatched_examples"))
    )
    report = counts.join(shown, ["field", "stage"], "left").select(
        "field", "stage", "label", "patterns", "values", "matched",
        (F.col("values") - F.col("matched")).alias("unmatched"),
        (F.col("matched") / F.col("values")).alias("coverage"),
        F.coalesce("unmatched_examples", F.array().cast("array<string>")).alias("unmatched_examples"),
    )
    first_enough = Window.partitionBy("field")
    enough = F.col("coverage") >= F.lit(target)
    best = F.min(F.when(enough, F.col("stage"))).over(first_enough)
    last = F.max("stage").over(first_enough)
    report = report.withColumn("enough", enough).withColumn("kept", F.col("stage") == F.coalesce(best, last))
    missed = per.filter(~F.col("hit")).select("field", "stage", "label", "ord", "text")
    return report.unionByName(missed, allowMissingColumns=True).orderBy("field", "stage", "ord")
