"""Drop lines that many documents share, keeping one document's copy.

Lines are compared by their key: white space stripped at both ends, A-Z in lower case. A
key of at least `MIN_CHARS` characters found in at least `MIN_DOCS` documents loses its lines
everywhere but in the document with the largest id.

Everything runs on Spark's built-in functions: documents are exploded into hashed line
keys, each key's documents are counted (rows of one document and key combine before
the shuffle), and the positions to drop return to the document, whose remaining
stretches of lines are put together again in order. Hashes are 128 bits wide.

Defined cases: a NULL or empty text is one empty line; a NULL id counts as one document that
sorts before all others; rows sharing an id count as one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goalline.llm.tables import doc_key, read

MIN_CHARS = 40
MIN_DOCS = 5
SPACES = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    return F.translate(F.trim(line, F.lit(SPACES)), UPPER, LOWER)


def drop_repeated_lines(
    documents: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """`documents` with `kept_text`, `n_lines` (before) and `n_dropped` added."""
    docs = documents.withColumns(
        {"_doc": doc_key(id_col), "_version": F.xxhash64(text_col), "_lines": F.split(F.coalesce(F.col(text_col), F.lit("")), "\n")}
    )
    lines = (
        docs.select("_doc", "_version", F.posexplode_outer("_lines").alias("place", "line"))
        .where(F.char_length("line") >= min_chars)
        .select("_doc", "_version", "place", line_key(F.col("line")).alias("key"))
        .where(F.char_length("key") >= min_chars)
        .select("_doc", "_version", "place", F.xxhash64("key").alias("key"), F.xxhash64(F.lit(1), "key").alias("key2"))
    )
    shared = (
        lines.select("key", "key2", "_doc")
        .distinct()
        .groupBy("key", "key2")
        .agg(F.count("*").alias("docs"), F.max("_doc").alias("keeper"))
        .where(F.col("docs") >= min_docs)
        .select("key", "key2", "keeper")
    )
    dropped = (
        lines.join(shared, ["key", "key2"])
        .where("_doc < keeper")
        .groupBy("_doc", "_version")
        .agg(F.array_sort(F.collect_set("place")).alias("_places"))
    )
    places = F.concat(F.array(F.lit(-1)), F.col("_places"), F.array(F.size("_lines")))
    stretches = F.transform(
        F.sequence(F.lit(1), F.size("_places") + 1),
        lambda i: F.slice("_lines", F.element_at(places, i) + 2, F.element_at(places, i + 1) - F.element_at(places, i) - 1),
    )
    return (
        docs.join(dropped, ["_doc", "_version"], "left")
        .withColumns(
            {
                "kept_text": F.array_join(F.when(F.col("_places").isNull(), F.col("_lines")).otherwise(F.flatten(stretches)), "\n"),
                "n_lines": F.size("_lines").cast("long"),
                "n_dropped": F.coalesce(F.size("_places"), F.lit(0)).cast("long"),
            }
        )
        .drop("_doc", "_version", "_lines", "_places")
    )


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document and how many went because other documents share them."""
    kept = drop_repeated_lines(read(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
