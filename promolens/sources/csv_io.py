"""CSV shards in and result tables out.

Shards are read by the column names in each file's header, whatever their order.
Writing uses RFC 4180 quoting (a quote inside a field is doubled), so text with commas,
quotes, apostrophes or accents reads back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from promolens.operators.joins import bounded_broadcast
from promolens.session import keep

_COMMON = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8", "nullValue": ""}
# An empty string is written as a quoted empty field so that it differs from null.
# Blanks around a value are part of it: brands may differ by them alone.
WRITE_OPTIONS = {**_COMMON, "emptyValue": '""', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# Quoted fields may hold line breaks; a file is then read by one task, which suits
# shards and result folders written as many part files. An unquoted empty field
# reads as null and a quoted one as the empty string: the null marker on read is a
# character that text never holds, since an empty marker would also match "".
READ_OPTIONS = {**_COMMON, "multiLine": "true", "nullValue": "\u0000"}


#: Most files whose column orders, a few hundred bytes each, are sent whole to every task.
MOST_SHARDS_SENT = 100_000


def csv_headers(spark: SparkSession, path: str) -> DataFrame:
    """(src_file, header): the column names of each CSV file under `path`, from its first line.

    Names hold no commas or line breaks; quotes and blanks around them are dropped.
    """
    lines = spark.read.text(path).select("value", "_metadata.file_name", "_metadata.file_block_start", F.monotonically_increasing_id().alias("line"))
    firsts = lines.where("file_block_start = 0").groupBy(F.col("file_name").alias("src_file")).agg(F.min_by("value", "line").alias("names"))
    names = F.transform(F.split("names", ","), lambda name: F.regexp_replace(name, r'^[\s"\x{FEFF}]+|[\s"]+$', ""))
    return firsts.select("src_file", names.alias("header"))


def read_csv_shards(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All CSV files under `path` as one table: columns are matched by name, and `src_file` names the row's file.

    Each file has a header row of its own. The rows of all files are read by position in
    one scan, and a table with one row per file tells where each column stands in it. A
    column that a file lacks is null there, a column that `schema` lacks is left out, and
    of a repeated name the first column counts. A value that does not fit its type fails.
    """
    headers = keep(csv_headers(spark, path))
    width = headers.agg(F.max(F.size("header"))).first()[0] or 1
    # Columns of one type are picked and cast together as an array, which costs far less per row than one by one.
    kinds = {}
    for field in schema.fields:
        kinds.setdefault(field.dataType, []).append(field.name)
    places = [F.array(*(F.array_position("header", F.lit(name)).cast("int") for name in names)).alias(f"places{k}") for k, names in enumerate(kinds.values())]
    order = bounded_broadcast(headers.select("src_file", *places), MOST_SHARDS_SENT)
    cells = [f"cell{i}" for i in range(width)]
    rows = spark.read.options(**READ_OPTIONS).schema(", ".join(f"{c} string" for c in cells)).csv(path)
    rows = rows.select(F.array(*cells).alias("cells"), F.col("_metadata.file_name").alias("src_file")).join(order, "src_file")

    def cell(place: Column) -> Column:
        return F.when(place > 0, F.get("cells", place - 1))

    values = [F.transform(f"places{k}", cell).cast(ArrayType(kind)).alias(f"values{k}") for k, kind in enumerate(kinds)]
    spots = {name: F.get(f"values{k}", F.lit(i)) for k, names in enumerate(kinds.values()) for i, name in enumerate(names)}
    # Spark gives file names in the form they have in a URL, where only a plus sign stands for itself.
    name = F.url_decode(F.replace("src_file", F.lit("+"), F.lit("%2B")))
    return rows.select(*values, name.alias("src_file")).select(*(spots[f.name].alias(f.name) for f in schema.fields), "src_file")


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(path)
