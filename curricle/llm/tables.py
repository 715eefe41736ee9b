"""Reading input tables and storing intermediate ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curricle.session import scratch_path

# Words are runs of anything but ASCII white space.
WHITE = " \t\n\x0b\x0c\r"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    Later steps then survive lost executors without repeating the work, and
    range partitioning can sample the rows cheaply.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spaced(text: Column) -> Column:
    """The text with every white-space character turned into a blank."""
    for c in WHITE[1:]:
        text = F.replace(text, F.lit(c), F.lit(" "))
    return text


def words(text: Column) -> Column:
    """Array of the words of a text; a null text has none."""
    return F.array_remove(F.split(spaced(F.coalesce(text, F.lit(""))), " "), "")


def discard(stored: DataFrame) -> None:
    """Delete the files of a table that ``store`` wrote and that nothing reads any more."""
    spark = stored.sparkSession
    for path in {f.rsplit("/", 1)[0] for f in stored.inputFiles()}:
        place = spark._jvm.org.apache.hadoop.fs.Path(path)
        place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


def apart(docs: DataFrame) -> DataFrame:
    """The documents as ``text``, ``row_id``, ``row_hash`` (of the text) and ``rest``, a struct of all other columns.

    So no column that documents bring along clashes with one that an operator adds.
    """
    rest = F.struct(*[c for c in docs.columns if c != "text"]).alias("rest")
    return docs.select("text", F.col("doc_id").alias("row_id"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("row_hash"), rest)


def together(df: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    """The columns of documents taken apart before, with some of them changed."""
    found = {"text": F.col("text")} | changed
    return df.select([found.get(c, F.col("rest").getField(c)).alias(c) for c in columns])
