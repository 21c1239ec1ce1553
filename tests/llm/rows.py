"""Small document tables for the tests. All texts, names and secrets here are made up."""

from pyspark.sql import SparkSession, DataFrame

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ODD_TEXTS = [None, "", " ", "\n\n", "word", "  ", "é" * 50, "\t".join(["A b"] * 40), "long " * 30_000]


def documents(spark: SparkSession, texts: list, schema: str = SCHEMA) -> DataFrame:
    """One document per text, numbered from 0; every other column is null."""
    return spark.createDataFrame([(i, text, None, None, None) for i, text in enumerate(texts)], schema)


def clashing(docs: DataFrame, *names: str) -> DataFrame:
    """``docs`` with more columns, of names that operators may use themselves."""
    for name in ("id", "rest", "version", "key", "value", "row", *names):
        docs = docs.selectExpr("*", f"'own {name}' AS `{name}`")
    return docs
