"""Pairs of files that share most of their lines, without comparing every file with every other.

Files with the same lines form one class.  Each class gets MinHash values, the
smallest hash of its lines under several hash functions; classes that agree in a
band of them are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Two files that share half of their lines agree in one band at least with a probability of 0.998.
BANDS = 22
ROWS = 2


def line_classes(files: DataFrame, name: str) -> DataFrame:
    """name, class (a digest of the distinct non-empty lines) and lines; files without lines are left out."""
    lines = F.array_sort(F.array_distinct(F.filter("lines", lambda x: x != "")))
    return files.select(name, lines.alias("lines")).where(F.size("lines") > 0).select(
        name, F.sha2(F.to_json("lines"), 256).alias("class"), "lines"
    )


def band_keys(classes: DataFrame) -> DataFrame:
    """One row for each class and band, with the band's MinHash values in one number."""
    least = lambda k: F.array_min(F.transform("lines", lambda x: F.xxhash64(F.lit(k), x)))
    bands = [F.xxhash64(F.lit(b), *[least(b * ROWS + r) for r in range(ROWS)]) for b in range(BANDS)]
    return classes.select("class", F.explode(F.array(*bands)).alias("band"))


def similar_files(left: DataFrame, right: DataFrame, name: str, least: float = 0.5) -> DataFrame:
    """Pairs of a left and a right file whose common lines are at least that share of all their lines.

    Both tables have a name column and lines, an array of texts.  Columns:
    left_<name>, right_<name> and similarity, which is exact.  A pair above the
    limit may be missed with the probability that BANDS states; equal files never are.
    """
    sides = [line_classes(side, name) for side in (left, right)]
    one, other = (s.select("class", "lines").dropDuplicates(["class"]) for s in sides)
    near = band_keys(one).join(band_keys(other).withColumnRenamed("class", "other"), "band").select("class", "other").distinct()
    lines = near.join(one, "class").join(other.select(F.col("class").alias("other"), F.col("lines").alias("others")), "other")
    shared = F.size(F.array_intersect("lines", "others"))
    similarity = (shared / (F.size("lines") + F.size("others") - shared)).alias("similarity")
    alike = lines.select("class", "other", similarity).where(F.col("similarity") >= least)
    names = [s.select(F.col("class").alias(key), F.col(name).alias(f"{side}_{name}"))
             for s, key, side in zip(sides, ("class", "other"), ("left", "right"), strict=True)]
    return alike.join(names[0], "class").join(names[1], "other").select(f"left_{name}", f"right_{name}", "similarity")
