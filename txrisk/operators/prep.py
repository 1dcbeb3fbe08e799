"""Model inputs: feature selection, drop-first indicator vocabulary, assembly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.operators import ranks
from txrisk.operators.lookups import broadcast_if_small
from txrisk.schema import CATEGORICAL_INPUTS, GOLD_COLUMNS, MODEL_EXCLUDED, MODEL_INPUTS

LABEL = "is_fraud"
KEY = "transaction_id"


def model_columns(columns: Sequence[str] = GOLD_COLUMNS) -> list[str]:
    """Gold columns that feed the model, in feature order (any other
    non-excluded column follows in its own order)."""
    present = [c for c in MODEL_INPUTS if c in columns]
    return present + [c for c in columns if c not in MODEL_EXCLUDED and c not in present]


def numeric_inputs(df: DataFrame) -> list[str]:
    """Numeric model inputs in column order (categorical inputs excluded)."""
    types = dict(df.dtypes)
    return [c for c in model_columns(df.columns) if c in types and types[c] != "string"]


def select_features(gold: DataFrame) -> DataFrame:
    """Labelled gold rows (label 0 or 1) projected to key, model inputs and label."""
    cols = [c for c in model_columns(gold.columns)]
    return gold.where(F.col(LABEL).isin(0, 1)).select(KEY, *cols, LABEL)


def indicator_vocabulary(df: DataFrame, columns: Sequence[str] = CATEGORICAL_INPUTS) -> DataFrame:
    """Drop-first levels per categorical column: distinct non-NULL values in
    code-point order, the first dropped. Columns: column_name, level,
    position (1-based), indicator."""
    levels = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("level")) for c in columns]))
    values = df.select(levels.alias("_v")).select("_v.*").where(F.col("level").isNotNull()).distinct()
    values = values.withColumns({"_code": F.col("level").cast("binary"), "_one": F.lit(1)})
    ranked = ranks.running_totals(values, ["column_name"], "_code", ["_one"])
    return (ranked.where("cum__one > 1")
            .select("column_name", "level", (F.col("cum__one") - 1).cast("int").alias("position"),
                    F.concat_ws("_", "column_name", "level").alias("indicator")))


def feature_table(numeric: Sequence[str], vocabulary: DataFrame,
                  columns: Sequence[str] = CATEGORICAL_INPUTS) -> DataFrame:
    """The ordered entries of the feature vector: position (1-based), feature (its name), and column_name and level
    of indicators. Numeric inputs come first, then the indicators column by column. There is a row for each level,
    so it stays a table."""
    sizes = {r["column_name"]: r["count"] for r in vocabulary.groupBy("column_name").count().collect()}
    first, at = [], len(numeric)
    for c in columns:
        first += [F.lit(c), F.lit(at)]
        at += sizes.get(c, 0)
    none = F.lit(None).cast("string")
    named = vocabulary.sparkSession.createDataFrame(list(enumerate(numeric, 1)), "position int, feature string")
    return named.select("position", "feature", none.alias("column_name"), none.alias("level")).unionByName(
        vocabulary.select((F.col("position") + F.element_at(F.create_map(*first), F.col("column_name"))).alias("position"),
                          F.col("indicator").alias("feature"), "column_name", "level"))


def layout(numeric: Sequence[str], table: DataFrame, columns: Sequence[str] = CATEGORICAL_INPUTS) -> tuple[int, list[int]]:
    """(number of numeric entries, sizes of the non-empty indicator blocks) of a feature table."""
    sizes = {r["column_name"]: r["count"] for r in table.groupBy("column_name").count().collect()}
    return len(numeric), [sizes[c] for c in columns if c in sizes]


def numeric_values(numeric: Sequence[str]) -> Column:
    """The numeric inputs as an array of doubles; NULL and NaN become 0.0."""
    return F.array(*[F.nanvl(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)) for c in numeric])


def sparse_features(df: DataFrame, numeric: Sequence[str], table: DataFrame, out: str = "features",
                    columns: Sequence[str] = CATEGORICAL_INPUTS) -> DataFrame:
    """Adds ``out``: the row's feature vector as a map from 0-based entry to value, without zeros.

    Numeric inputs are cast to double; NULL and NaN count as zero, and so do levels that the feature table doesn't
    have. A row's size doesn't depend on the number of levels.
    """
    kept = df.columns
    for c in columns:
        places = table.where(F.col("column_name") == c).select(F.col("level").alias(f"_level_{c}"), (F.col("position") - 1).alias(f"_at_{c}"))
        df = df.join(broadcast_if_small(places), F.col(c) == F.col(f"_level_{c}"), "left")
    numbers = F.transform(numeric_values(numeric), lambda x, i: F.struct(i.alias("at"), x.alias("value")))
    entries = F.concat(numbers, F.array(*[F.struct(F.col(f"_at_{c}").alias("at"), F.lit(1.0).alias("value")) for c in columns]))
    present = F.filter(entries, lambda e: e["at"].isNotNull() & (e["value"] != 0))
    return df.select(*kept, F.map_from_entries(present).alias(out))


def dense_features(features: Column, size: int, numbers: int) -> Column:
    """Sparse features as an array with an entry for each position. The first ``numbers`` are looked up; further ones are
    few among many zeros, so the runs of zeros between them are filled in whole."""
    first = F.array(*[F.coalesce(F.try_element_at(features, F.lit(i)), F.lit(0.0)) for i in range(numbers)])
    others = F.array_sort(F.filter(F.map_keys(features), lambda at: at >= numbers))
    zeros = lambda n: F.array_repeat(F.lit(0.0), n)
    runs = F.transform(others, lambda at, i: F.concat(
        zeros(at - F.coalesce(F.get(others, i - 1) + 1, F.lit(numbers))), F.array(F.element_at(features, at))))
    end = zeros(size - F.coalesce(F.try_element_at(others, F.lit(-1)) + 1, F.lit(numbers)))
    return F.concat(first, F.flatten(runs), end)


def split_features(features: Column, layout: tuple[int, Sequence[int]]) -> tuple[Column, Column]:
    """(numeric entries, 0-based active position per indicator block or -1) of sparse features."""
    numbers = F.array(*[F.coalesce(F.try_element_at(features, F.lit(i)), F.lit(0.0)) for i in range(layout[0])])
    levels, start = [], layout[0]
    for size in layout[1]:
        inside = F.filter(F.map_keys(features), lambda at: (at >= start) & (at < start + size))
        levels.append(F.coalesce(F.get(inside, 0) - start, F.lit(-1)))
        start += size
    return numbers.cast("array<double>"), F.array(*levels).cast("array<int>")
