"""Misspelt values, found by their likeness to much more frequent ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.functions import null_tokens
from stratum.sources.tables import materialize

# A value is misspelt if a like one has this many times its rows.
TIMES = 5
# Two edits are allowed between values of this length, and one if either is shorter.
LONG = 8


def value_form(column: str | Column) -> Column:
    """Spellings that differ only in case and outer spaces have one form."""
    return F.lower(F.trim(column))


def count_spellings(df: DataFrame, columns, nulls=("", "NULL", "null")) -> DataFrame:
    """Rows of every trimmed spelling of several columns, without nulls and blanks."""
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                          F.trim(null_tokens(c, nulls)).alias("spelling")) for c in columns]))
    return (df.select(values.alias("_v")).select("_v.*").where("spelling != ''")
            .groupBy("column_name", "spelling").agg(F.count(F.lit(1)).alias("n")))


def _pieces(edits: int, shifts: bool) -> Column:
    """Pieces by which forms within ``edits`` edits are sure to meet.

    A form is cut into one piece more than there are edits, so a like form holds one
    of them unchanged, moved by no more than the edits. With ``shifts``, those are the
    places looked at, for every length that a like form may have.
    """
    form, parts = F.col("form"), edits + 1
    moves = range(-edits, edits + 1) if shifts else (0,)
    found = []
    for longer in moves:
        length = F.length(form) + longer
        for part in range(parts):
            begin = F.floor(length * part / parts).cast("int")
            size = F.floor(length * (part + 1) / parts).cast("int") - begin
            for move in moves:
                at = begin + move
                found.append(F.when((length > 0) & (at >= 0) & (at + size <= F.length(form)), F.struct(
                    F.lit(edits).alias("edits"), length.alias("length"), F.lit(part).alias("part"),
                    F.substring(form, at + 1, size).alias("piece"))))
    return F.array(*found)


def _with_pieces(forms: DataFrame, shifts: bool) -> DataFrame:
    length = F.length("form")
    one, two = _pieces(1, shifts), _pieces(2, shifts)
    none = F.slice(one, 1, 0)
    both = F.concat(F.when(length <= LONG, one).otherwise(none), F.when(length >= LONG, two).otherwise(none))
    return forms.withColumn("_p", F.explode(F.array_distinct(F.filter(both, lambda p: p.isNotNull()))))


def misspellings(spellings: DataFrame) -> DataFrame:
    """Misspelt forms with their correction and number of rows.

    ``spellings`` has ``column_name``, ``spelling`` and its rows ``n``. Another form of
    the column corrects a form if it has TIMES its rows and is within two edits (one if
    either is shorter than LONG). The one with the fewest edits is taken, then the most
    frequent one, then the first by code point; if that is misspelt itself, its own
    correction. Forms are compared only if they share a piece, never all with all.
    """
    usual = F.min_by("spelling", F.struct(-F.col("n"), "spelling"))
    forms = materialize(spellings.groupBy("column_name", value_form("spelling").alias("form"))
                        .agg(F.sum("n").alias("n"), usual.alias("usual")), "spelling-forms")
    frequent = _with_pieces(forms.where(F.col("n") >= TIMES).drop("usual"), shifts=False)
    frequent = frequent.withColumnsRenamed({"form": "to", "n": "to_n"})
    near = (_with_pieces(forms.drop("usual"), shifts=True).join(frequent, ["column_name", "_p"])
            .where(F.col("to_n") >= TIMES * F.col("n")).select("column_name", "form", "n", "to", "to_n").distinct())
    edits = F.levenshtein("form", "to")
    allowed = F.when(F.least(F.length("form"), F.length("to")) < LONG, 1).otherwise(2)
    found = materialize(near.withColumn("edits", edits).where(F.col("edits") <= allowed)
                        .groupBy("column_name", "form", "n")
                        .agg(F.min(F.struct("edits", -F.col("to_n"), "to"))["to"].alias("to")), "corrections")
    # Each correction has TIMES the rows of what it corrects, so chains are short, and each turn halves them.
    further = found.select("column_name", F.col("form").alias("to"), F.col("to").alias("_next"))
    while not found.join(further, ["column_name", "to"], "left_semi").isEmpty():
        found = materialize(found.join(further, ["column_name", "to"], "left").select(
            "column_name", "form", "n", F.coalesce("_next", "to").alias("to")), "corrections")
        further = found.select("column_name", F.col("form").alias("to"), F.col("to").alias("_next"))
    return found.join(forms.select("column_name", F.col("form").alias("to"), "usual"), ["column_name", "to"]).select(
        "column_name", F.col("form").alias("misspelling"), F.col("usual").alias("correction"),
        F.col("n").alias("affected_rows"))


def correct_spelling(df: DataFrame, repairs: DataFrame, columns) -> DataFrame:
    """The rows with misspelt values of ``columns`` replaced; other values stay as they are."""
    for c in columns:
        fixes = repairs.where(F.col("column_name") == c).select(F.col("misspelling").alias("_form"),
                                                                F.col("correction").alias("_fix"))
        df = (df.join(fixes, value_form(df[c]) == F.col("_form"), "left")
              .withColumn(c, F.coalesce("_fix", c)).drop("_form", "_fix"))
    return df
