"""One name for every spelling of a district.

Reports spell a district in several ways: upper case, a trailing space,
accents as one character or two.  Charts and joins compare exact text, so
such spellings split a district.  Two names mean the same place when they
are equal after Unicode NFC normalisation, lower-casing and removal of
spaces around them.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from casepanel.session import materialize


@F.pandas_udf(StringType())
def place_key(names: pd.Series) -> pd.Series:
    """What all spellings of a place have in common; Spark has no function for Unicode normalisation."""
    return names.map(lambda n: unicodedata.normalize("NFC", n).lower().strip(" "), na_action="ignore")


def conform_district_names(panel: DataFrame, shapes: DataFrame) -> DataFrame:
    """Each district text of ``panel`` with the one name of its place and its number of rows.

    The name is the shape's, the first in code point order if the place
    has several, else the commonest spelling.  Rows are counted per
    spelling first, so only distinct names are normalised and joined.
    """
    counted = panel.where(F.col("district").isNotNull()).groupBy("district").agg(F.count(F.lit(1)).alias("rows"))
    names = materialize(counted.withColumn("place", place_key("district")), "district_names")
    commonest = F.min_by("district", F.struct(F.negative("rows"), F.col("district")))
    spelt = names.groupBy("place").agg(commonest.alias("spelling"))
    drawn = shapes.select("district").distinct().groupBy(place_key("district").alias("place"))
    return (
        names.join(spelt, "place")
        .join(drawn.agg(F.min("district").alias("shape")), "place", "left")
        .select(
            "district",
            F.coalesce("shape", "spelling").alias("canonical"),
            F.col("shape").isNotNull().alias("has_shape"),
            "rows",
        )
    )
