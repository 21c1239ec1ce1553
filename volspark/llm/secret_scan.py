"""Secrets in documents: long mixed tokens that a random forest takes for keys, not for noise.

Every run of 16 characters or more of a key's alphabet is a candidate if it has a digit or, beyond its
first letter, a capital, or if a word like "password" stands before it; a word may have many, as in
minified JSON.  Equals signs belong to a run only as padding at its end.  The forest is trained on labelled findings and removes false positives by the
candidate's length, the transitions between kinds of characters, how much of it dictionary
words cover, the document's path and the neighbouring words.  Everything runs as built-in
functions and Spark's own forest, in one pass over the texts without a shuffle.

Defined results: null and empty texts have no candidates, a null path is an empty one, and a
token that occurs twice is reported twice.  Without labelled findings of both kinds there is
nothing to tell them apart by: all candidates stay, with a null chance.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_KEY, _END = "[A-Za-z0-9+/_-]", "(?![A-Za-z0-9+/_=-])"
TOKEN = f"(?:{_KEY}{{16,}}(?:==?{_END})?|{_KEY}{{15}}==?{_END}|{_KEY}{{14}}=={_END})"
#: The text from the end of the run before, and the run.
_NEXT_TOKEN = rf"\G([\s\S]*?)({TOKEN})"
#: Frequent words and word parts of names in code and prose, which random keys lack.
DICTIONARY = (
    "tion ment able ing the and for with from this that not new old test data file name user "
    "list item page text image main index value number string class type time date order "
    "first last next node table column version config default example sample http www com"
).split()
KEY_WORDS = "key|token|secret|passw|auth|credential|bearer|private|access"
#: What a run must have to be a candidate wherever it stands.
_MIXED = "[0-9]|[^A-Z][A-Z]|[A-Z]{2}"
FEATURES = ["length", "transitions", "digits", "upper", "distinct", "hexadecimal", "covered",
            "trial_path", "key_before", "assigned", "key_after"]


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               path_col: str | None = "source") -> DataFrame:
    """Candidates by row: ``doc_id``, ``word`` (its number in the text), ``value``, the words ``before``, ``after``, ``path``.

    Before a word's first run are two words and the word's beginning, before a later run the run
    ahead of it and what joins them.  After a run is what joins it to the next, or the next word.
    """
    path = F.col(f"`{path_col}`").cast("string") if path_col else F.lit("")
    rows = docs.select(
        F.col(f"`{id_col}`").alias("doc_id"), F.coalesce(path, F.lit("")).alias("path"),
        F.split(F.col(f"`{text_col}`"), r"[\x20\x09-\x0D]+").alias("words"))

    def at(i: Column) -> Column:
        return F.coalesce(F.get("words", i), F.lit(""))

    def may_hold_key(i: Column) -> Column:
        near = F.lower(F.concat_ws(" ", at(i - 2), at(i - 1), at(i)))
        return (F.length(at(i)) >= 16) & (at(i).rlike(_MIXED) | near.rlike(KEY_WORDS)) & at(i).rlike(TOKEN)

    long = F.filter(F.sequence(F.lit(0), F.size("words") - 1), may_hold_key)
    words = rows.filter(F.col("words").isNotNull()).select("doc_id", "path", F.explode(F.transform(long, lambda i: F.struct(
        i.alias("word"), at(i).alias("text"), F.concat_ws(" ", at(i - 2), at(i - 1), F.lit("")).alias("ahead"),
        at(i + 1).alias("behind")))).alias("w")).select("doc_id", "path", "w.*")
    runs = words.select("doc_id", "path", "word", "ahead", "behind",
                        F.regexp_extract_all("text", F.lit(_NEXT_TOKEN), F.lit(1)).alias("gaps"),
                        F.regexp_extract_all("text", F.lit(_NEXT_TOKEN), F.lit(2)).alias("runs"))
    found = F.transform("runs", lambda run, j: F.struct(
        run.alias("value"),
        F.concat(F.when(j == 0, F.col("ahead")).otherwise(F.get("runs", j - 1)), F.get("gaps", j)).alias("before"),
        F.coalesce(F.get("gaps", j + 1), F.col("behind")).alias("after")))
    return (runs.select("doc_id", "word", "path", F.explode(found).alias("found"))
            .select("doc_id", "word", "found.*", "path")
            .filter(F.col("value").rlike(_MIXED) | F.lower("before").rlike(KEY_WORDS)))


def features(found: DataFrame) -> DataFrame:
    """``found`` with a number for each of ``FEATURES``."""
    value, before = F.col("value"), F.lower("before")
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "0")
    length = F.length(value).cast("double")
    words = F.regexp_replace(F.lower(value), "|".join(DICTIONARY), "")
    numbers = [
        length, F.length(kinds) / length, F.length(F.regexp_replace(value, "[^0-9]", "")) / length,
        F.length(F.regexp_replace(value, "[^A-Z]", "")) / length,
        F.size(F.array_distinct(F.split(value, ""))) / length, value.rlike("^([0-9a-f]+|[0-9A-F]+)$"),
        1 - F.length(words) / length, F.lower("path").rlike("test|example|sample|doc|fixture"),
        before.rlike(KEY_WORDS), before.rlike("[:=]"), F.lower("after").rlike(KEY_WORDS)]
    return found.withColumns({f"f_{name}": x.cast("double") for name, x in zip(FEATURES, numbers)})


def train_filter(findings: DataFrame, trees: int = 20, depth: int = 6, seed: int = 11) -> PipelineModel | None:
    """Forest of labelled findings: columns of ``candidates`` and ``secret`` (boolean). None without both labels."""
    rows = features(findings.filter(F.col("secret").isNotNull())).withColumn("label", F.col("secret").cast("double"))
    if rows.select("label").distinct().count() < 2:
        return None
    assembler = VectorAssembler(inputCols=[f"f_{name}" for name in FEATURES], outputCol="features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed)
    return PipelineModel([assembler, forest.fit(assembler.transform(rows))])


def find_secrets(docs: DataFrame, model: PipelineModel | None, least_chance: float = 0.5,
                 id_col: str = "doc_id", text_col: str = "text", path_col: str | None = "source") -> DataFrame:
    """Secrets by row: ``doc_id``, ``word``, ``value``, ``chance``."""
    found = features(candidates(docs, id_col, text_col, path_col))
    if model is None:
        return found.select("doc_id", "word", "value", F.lit(None).cast("double").alias("chance"))
    scored = model.transform(found).withColumn("chance", vector_to_array("probability")[1])
    return scored.filter(F.col("chance") >= least_chance).select("doc_id", "word", "value", "chance")
