"""Students who may have been entered twice, with typing errors in their name.

If two names differ in at most two characters, at least one third of the shorter
appears in the longer unchanged. Before it lie no more edits than thirds, and
after it too, which leaves few places for it (3 to 5 for each length). So names
meet by their thirds, and only names that meet are compared letter by letter. Where
both birth dates are known, they have to agree and are part of the meeting
key, which keeps frequent names from meeting each other in masses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_EDITS = 2


def _third(name: Column, i: Column, length: Column) -> Column:
    """Part i (0 to MOST_EDITS) of a name, as (first place, number of characters)."""
    parts = MOST_EDITS + 1
    begin = F.call_function("div", length * i, F.lit(parts))
    return F.struct(begin.alias("begin"), (F.call_function("div", length * (i + 1), F.lit(parts)) - begin).alias("size"))


def likely_same_students(students: DataFrame) -> DataFrame:
    """Pairs of clean students whose full names differ in at most two characters
    and whose birth dates are equal or not both known.

    Names are compared in lower case; an edit inserts, deletes or replaces one
    character. Returns student_id (the smaller), other_student_id,
    edit_distance and same_birth_date (true, or null if a date is missing).
    """
    name = F.lower(F.concat_ws(" ", "first_name", "last_name"))
    people = (students.where("first_name is not null and last_name is not null")
              .select("student_id", name.alias("name"), F.length(name).cast("long").alias("length"), "date_of_birth"))
    numbers = F.explode(F.sequence(F.lit(0), F.lit(MOST_EDITS))).alias("part")

    # Every name states its thirds, and where it might hold those of names as long or shorter.
    own = people.select("*", numbers).withColumn("place", _third(F.col("name"), F.col("part"), F.col("length")))
    own = own.withColumn("text", F.substring("name", F.col("place.begin") + 1, F.col("place.size")))
    begin, longer_by = F.col("place.begin"), F.col("longer_by")
    edits_after = F.lit(MOST_EDITS) - F.col("part")
    first = F.greatest(begin - F.col("part"), begin + longer_by - edits_after, F.lit(0))
    last = F.least(begin + F.col("part"), begin + longer_by + edits_after, F.col("length") - F.col("place.size"))
    asked = (people.select("*", numbers).withColumn("longer_by", F.explode(F.sequence(F.lit(0), F.lit(MOST_EDITS))))
             .withColumn("other_length", F.col("length") - longer_by)
             .where("other_length > 0").withColumn("place", _third(F.col("name"), F.col("part"), F.col("other_length")))
             .withColumn("begin", F.explode(F.when(first <= last, F.sequence(first, last))))
             .withColumn("text", F.substring("name", F.col("begin") + 1, F.col("place.size"))))

    left = own.select("part", "text", "length", *[F.col(c).alias(f"a_{c}") for c in ("student_id", "name", "date_of_birth")])
    # Spark takes these for as few as the students and would send them all to every executor.
    right = asked.select("part", "text", F.col("other_length").alias("length"), "longer_by",
                         *[F.col(c).alias(f"b_{c}") for c in ("student_id", "name", "date_of_birth")])
    key = ["part", "text", "length"]
    dated = left.where("a_date_of_birth is not null").withColumn("born", F.col("a_date_of_birth")).join(
        right.where("b_date_of_birth is not null").withColumn("born", F.col("b_date_of_birth")).hint("merge"), [*key, "born"]).drop("born")
    undated = left.where("a_date_of_birth is null").join(right.hint("merge"), key).unionByName(
        left.where("a_date_of_birth is not null").join(right.where("b_date_of_birth is null").hint("merge"), key))
    edits = F.levenshtein("a_name", "b_name", MOST_EDITS)
    return (dated.unionByName(undated)
            .where("a_student_id < b_student_id or (longer_by > 0 and a_student_id > b_student_id)").withColumn("edit_distance", edits).where("edit_distance >= 0")
            .select(F.least("a_student_id", "b_student_id").alias("student_id"), F.greatest("a_student_id", "b_student_id").alias("other_student_id"),
                    "edit_distance", F.when(F.col("a_date_of_birth") == F.col("b_date_of_birth"), True).alias("same_birth_date"))
            .distinct())
