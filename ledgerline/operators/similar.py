"""Products that the catalog seems to list under several ids: a join on nearly equal names.

Names within a few edits of each other share a piece.  A name of ``n``
characters is cut into one piece more than the edits it may be away from a name
at least as long; so at least one piece stays whole in any such name and is
found there, not far from its old place.  Only names that share a piece, a brand
and a category meet, and only these are compared in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.names import name_key
from ledgerline.session import materialize

#: Names are alike up to one edit for so many characters of the longer one.
CHARACTERS_PER_EDIT = 10

# A name of n characters differs from a longer alike one by at most n div 9 edits.
_PIECES = f"(n div {CHARACTERS_PER_EDIT - 1} + 1)"
_CUT = f"""transform(sequence(0, {_PIECES} - 1), k -> struct(
    int(k * n div {_PIECES}) AS place,
    substring(name, int(k * n div {_PIECES}) + 1, int((k + 1) * n div {_PIECES}) - int(k * n div {_PIECES})) AS piece))"""
# Lengths of the pieces of all names that are alike and no longer.
_LENGTHS = f"""array_distinct(flatten(transform(sequence(n - n div {CHARACTERS_PER_EDIT}, n), m -> array(
    int(m div (m div {CHARACTERS_PER_EDIT - 1} + 1)), int(m div (m div {CHARACTERS_PER_EDIT - 1} + 1)) + 1))))"""


def alike_names(names: DataFrame) -> DataFrame:
    """Pairs of different names in one group that are alike: ``group, name, other, distance``.

    ``names`` has distinct rows of ``group`` and ``name``.  ``other`` is no
    longer than ``name``; of two equally long names, both orders are returned.
    """
    sized = names.withColumn("n", F.length("name"))
    cut = sized.select("group", F.col("name").alias("other"), F.col("n").alias("other_n"), F.inline(F.expr(_CUT)))
    read = sized.select("group", "name", "n", F.explode(F.expr(_LENGTHS)).alias("length")).where("length <= n AND length > 0")
    starts = read.withColumn("start", F.explode(F.expr("sequence(0, n - length)")))
    parts = starts.select("group", "name", "n", "start", F.expr("substring(name, start + 1, length)").alias("piece"))
    edits = f"n div {CHARACTERS_PER_EDIT}"
    near = f"other <> name AND other_n BETWEEN n - {edits} AND n AND abs(start - place) <= {edits}"
    candidates = parts.join(cut, ["group", "piece"]).where(near).select("group", "name", "n", "other").distinct()
    return candidates.withColumn("distance", F.levenshtein("name", "other")).where(f"distance <= {edits}").drop("n")


def similar_products(catalog: DataFrame) -> DataFrame:
    """Pairs of ids with the same brand and category and alike names, with the least distance of such names.

    Names are compared regardless of letter case, spacing and Unicode form; they
    are alike if a tenth of the longer one's characters or fewer have to be
    inserted, deleted or replaced.  Catalog rows without an id, name, brand or
    category are left out, and repeated ones change nothing.
    """
    rows = catalog.select("Id", "Name", "Brand", "Category").dropna().distinct()
    forms = rows.select("Name").distinct().withColumn("form", name_key(F.col("Name"))).where("form IS NOT NULL")
    listed = materialize(
        rows.join(forms, "Name").select("Id", F.struct("Brand", "Category").alias("group"), F.col("form").alias("name")).distinct(), "product-names"
    )
    pairs = alike_names(listed.select("group", "name").distinct())
    left, right = listed.withColumnRenamed("Id", "id_1"), listed.withColumnRenamed("Id", "id_2")
    same = left.join(right, ["group", "name"]).where("id_1 < id_2").select("id_1", "id_2", F.lit(0).alias("distance"))
    apart = left.join(pairs, ["group", "name"]).join(right.withColumnRenamed("name", "other"), ["group", "other"]).where("id_1 <> id_2")
    found = same.unionByName(apart.select("id_1", "id_2", "distance"))
    return found.groupBy(F.least("id_1", "id_2").alias("id_a"), F.greatest("id_1", "id_2").alias("id_b")).agg(F.min("distance").alias("distance"))
